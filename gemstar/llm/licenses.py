"""Licence notices and identifier tags in documents."""

from __future__ import annotations

import re

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Phrases that name a licence, in lower-case words, with the label each gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Further notices; their labels are identifiers like those in tags.
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl-2.0",
    "bsd license": "bsd",
    "isc license": "isc",
    "creative commons attribution": "cc-by-4.0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
TAGGED = re.compile(rb"spdx-license-identifier:[ \t]*([^\r\n]*)")
EXPRESSION_PART = re.compile(r"[()]|[a-z0-9][a-z0-9.+-]*")

# How sure each kind of evidence makes us that the text is under that licence.
CONFIDENCE = {"phrase": 0.8, "notice": 0.6, "tag": 0.95}

PRECEDENCE = {"or": 1, "and": 2, "with": 3}

# ASCII letters become lower case; other ASCII characters but digits separate words.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
    for c in range(256))


def parse_expression(text: str) -> list[str]:
    """Licence identifiers of an expression such as ``(mit or apache-2.0) and isc``.

    A shunting-yard parser puts the operators after their operands by
    precedence; evaluation then joins the operands' identifiers, where ``with``
    attaches an exception to one licence.  Words after a complete expression
    are ignored; text that is no expression gives no identifiers.
    """
    output: list[str] = []
    waiting: list[str] = []
    operand = False
    for part in EXPRESSION_PART.findall(text.lower()):
        if part in PRECEDENCE:
            if not operand:
                return []
            while waiting and waiting[-1] != "(" and PRECEDENCE[waiting[-1]] >= PRECEDENCE[part]:
                output.append(waiting.pop())
            waiting.append(part)
            operand = False
        elif part == ")":
            if not operand or "(" not in waiting:
                break
            while (top := waiting.pop()) != "(":
                output.append(top)
        elif operand:
            break
        elif part == "(":
            waiting.append(part)
        else:
            output.append(part)
            operand = True
    if not operand or "(" in waiting:
        return []
    values: list[list[str]] = []
    for part in output + waiting[::-1]:
        if part not in PRECEDENCE:
            values.append([part])
            continue
        right, left = values.pop(), values.pop()
        values.append([f"{left[-1]} with {right[0]}"] if part == "with" else left + right)
    return values.pop()


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, phrases in (("phrase", PHRASES), ("notice", NOTICES), ("tag", {TAG: ""})):
        for phrase, label in phrases.items():
            found.add_word(f" {phrase} ", (kind, label, len(phrase) + 2))
    found.make_automaton()
    return found


SCHEMA = ("n_words long, places array<struct<word:long,kind:string,label:string>>, "
          "labels array<string>, score double")


def license_evidence(text: Column) -> Column:
    """Licence evidence of a text: a struct of ``n_words``, ``places``, ``labels``, ``score``.

    An Aho-Corasick automaton finds every place where the words of a known
    phrase stand in a row.  ``places`` gives the number of the first word
    (from 0), the kind of evidence and its label, in order.  Identifier tags
    add the licences of their expressions.  ``labels`` are distinct and
    sorted; ``score`` (0 to 1) is the chance that at least one piece of
    evidence holds.  NULL and empty texts have no words and no evidence.
    """

    @F.pandas_udf(SCHEMA)
    def scan(texts: pd.Series) -> pd.DataFrame:
        automaton = _automaton()
        rows = []
        for raw in texts:
            raw = raw or b""
            words = raw.translate(WORD_BYTES).split()
            places = []
            line = f" {b' '.join(words).decode('latin-1')} "
            at = word = 0
            found = sorted((end + 1 - size, kind, label) for end, (kind, label, size) in automaton.iter(line))
            tagged = any(kind == "tag" for _, kind, _ in found)
            for start, kind, label in found:
                word += line.count(" ", at, start)
                at = start
                if kind != "tag":
                    places.append((word, kind, label))
            labels = {label for _, _, label in places}
            doubt = 1.0
            for kind in {kind for _, kind, _ in places}:
                doubt *= 1 - CONFIDENCE[kind]
            if tagged:
                for expression in TAGGED.findall(raw.lower()):
                    if ids := parse_expression(expression.decode("utf-8", "replace")):
                        labels.update(ids)
                        doubt *= 1 - CONFIDENCE["tag"]
            rows.append((len(words), places, sorted(labels), 1 - doubt))
        frame = pd.DataFrame(rows, columns=["n_words", "places", "labels", "score"])
        frame["places"] = [[{"word": w, "kind": k, "label": x} for w, k, x in p] for p in frame["places"]]
        return frame

    return scan(text.cast("binary"))
