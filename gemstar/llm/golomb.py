"""Golomb-Rice codes for ascending whole numbers."""

from __future__ import annotations

import struct

import numpy as np

HEADER = struct.Struct("<QB")


def encode(values: np.ndarray) -> bytes:
    """Ascending unsigned 64-bit numbers as bytes; repeats are allowed.

    The steps between numbers are coded with as many low bits as suit their
    mean, and the rest as a run of zeros closed by a one.  ``n`` numbers spread
    evenly below ``m`` take about ``log2(m / n) + 1.5`` bits each.
    """
    values = np.asarray(values, np.uint64)
    if not len(values):
        return HEADER.pack(0, 0)
    steps = np.diff(values, prepend=np.uint64(0))
    low = max(int(int(values[-1]) / len(values) * 0.7).bit_length() - 1, 0)
    bits = np.unpackbits((steps << np.uint64(64 - low) if low else steps).astype(">u8").view(np.uint8)
                         .reshape(-1, 8), axis=1, count=low)
    ends = np.cumsum((steps >> np.uint64(low)).astype(np.int64) + 1) - 1
    runs = np.zeros(ends[-1] + 1, np.uint8)
    runs[ends] = 1
    return HEADER.pack(len(values), low) + np.packbits(bits).tobytes() + np.packbits(runs).tobytes()


def decode(code: bytes) -> np.ndarray:
    """The numbers that :func:`encode` was given."""
    n, low = HEADER.unpack_from(code)
    if not n:
        return np.zeros(0, np.uint64)
    data = np.frombuffer(code, np.uint8, offset=HEADER.size)
    size = (n * low + 7) // 8
    bits = np.zeros((n, 64), np.uint8)
    bits[:, 64 - low:] = np.unpackbits(data[:size], count=n * low).reshape(n, low)
    ends = np.flatnonzero(np.unpackbits(data[size:]))
    steps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(low)
    return np.cumsum(steps | np.packbits(bits, axis=1).view(">u8").ravel().astype(np.uint64), dtype=np.uint64)
