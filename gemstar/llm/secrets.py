"""Credentials in texts: fixed patterns plus a character model of random strings."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A keyword, an assignment sign and a value; keyword letters in either case.
KEYWORD = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
VALUE = r"[A-Za-z0-9+/_.=-]+"
ASSIGNED = f"{KEYWORD}({VALUE})"
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX_KEY = r"[0-9a-f]{16,}"
# Unbroken strings that the character model judges.
STRING = r"[A-Za-z0-9+/_-]{16,}"

MIN_ASSIGNED = 12
# Stands in a text where a secret was.
MARK = "[secret]"
KINDS = ("assign", "access", "hex", "random")

# Symbols of the character model; any other character counts as the last one.
UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
ALPHABET = f"{UPPER}{LOWER}{DIGITS}+/_-?"
# What random keys are written in.
KEY_ALPHABETS = (
    UPPER + DIGITS, LOWER + DIGITS, UPPER + LOWER, UPPER + LOWER + DIGITS, f"{UPPER}{LOWER}{DIGITS}+/",
    f"{UPPER}{LOWER}{DIGITS}_-", f"ABCDEF{DIGITS}")
# Pairs that each of these alphabets, and the secrets of the samples together, count for.
PAIRS = 60_000


def _matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def labelled_strings(documents: DataFrame, text: str = "text") -> DataFrame:
    """Long strings of the documents with a label: ``string``, ``secret`` (1 or 0).

    Strings within assigned values, and those that hold an access key or a
    hexadecimal key, are secrets; the other unbroken strings are ordinary
    identifiers and words.
    """
    whole = F.col(text)
    values = F.array_join(F.regexp_extract_all(whole, F.lit(ASSIGNED), F.lit(1)), " ")
    others = F.regexp_replace(whole, f"({KEYWORD}){VALUE}", "$1 ")
    found = documents.select(F.explode(F.array(
        F.struct(_matches(values, STRING).alias("strings"), F.lit(True).alias("assigned")),
        F.struct(_matches(others, STRING).alias("strings"), F.lit(False).alias("assigned")))).alias("part"))
    is_secret = F.col("assigned") | F.col("string").rlike(f"{ACCESS_KEY}|{HEX_KEY}")
    return (found.select("part.assigned", F.explode("part.strings").alias("string"))
            .select("string", is_secret.cast("int").alias("secret")))


def train_string_model(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of character pairs, from labelled ``string``, ``secret`` rows.

    Two first-order Markov models are compared.  That of secrets is counted on
    the secrets of the samples and on evenly random strings of each of the
    :data:`KEY_ALPHABETS`, all with equal weight, so that keys of one common
    kind do not hide the others.  That of ordinary strings is scaled to the
    same number of pairs before each gets one extra observation of every pair:
    the ratios do not depend on how many samples there are of either kind.

    The result has one number per pair of :data:`ALPHABET` symbols, row by row:
    positive where the pair is likelier in a secret.  Its size does not depend
    on the data.  Without ordinary samples every ratio is 0.
    """
    chars = F.split("string", "")
    pairs = F.transform(F.arrays_zip(chars.alias("a"), F.slice(chars, 2, F.greatest(F.size(chars), F.lit(1))).alias("b")),
                        lambda p: F.concat(p["a"], p["b"]))
    rows = (samples.where(F.length("string") > 1).select("secret", F.explode(pairs).alias("pair"))
            .where("pair is not null")
            .groupBy("secret", "pair").agg(F.count("*").alias("n")).collect())
    size = len(ALPHABET)
    code = {c: i for i, c in enumerate(ALPHABET)}
    counts = {0: [1.0] * size * size, 1: [1.0] * size * size}
    total = {k: sum(r.n for r in rows if r.secret == k) for k in (0, 1)}
    if not total[0]:
        return [0.0] * size * size
    weight = {0: PAIRS * (len(KEY_ALPHABETS) + (total[1] > 0)), 1: PAIRS}
    for r in rows:
        a, b = (code.get(c, size - 1) for c in r.pair)
        counts[r.secret][a * size + b] += weight[r.secret] * r.n / total[r.secret]
    for letters in KEY_ALPHABETS:
        for a in letters:
            for b in letters:
                counts[1][code[a] * size + code[b]] += PAIRS / len(letters) ** 2
    ratios = []
    for a in range(size):
        secret, plain = (counts[k][a * size:(a + 1) * size] for k in (1, 0))
        gap = math.log(sum(plain) / sum(secret))
        ratios += [math.log(s / p) + gap for s, p in zip(secret, plain, strict=True)]
    return ratios


def _ratio(string: Column, model: list[float]) -> Column:
    """Log-likelihood ratio of a string: secret over ordinary, in one walk over its characters."""
    weights = F.from_json(F.lit(str(model)), "array<double>")
    size = len(ALPHABET)

    def step(acc: Column, char: Column) -> Column:
        place = F.instr(F.lit(ALPHABET), char)
        code = F.when(place > 0, place - 1).otherwise(size - 1)
        return F.struct(code.alias("last"), (acc["sum"] + F.when(
            acc["last"] >= 0, F.get(weights, acc["last"] * size + code)).otherwise(0.0)).alias("sum"))

    return F.aggregate(F.split(string, ""), F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum")),
                       step, lambda acc: acc["sum"])


def _located(text: Column, pattern: str, matches: Column, kind: int, keep) -> Column:
    """Spans of ``matches`` in ``text``; ``pattern`` must be what found them.

    The text between matches gives the distance from each match to the next.
    """
    between = F.transform(F.split(text, pattern), F.char_length)
    lengths = F.transform(matches, F.char_length)
    placed = F.aggregate(
        F.arrays_zip(matches.alias("match"), lengths.alias("length"), between.alias("gap")),
        F.struct(F.lit(0).alias("at"), F.expr(
            "cast(array() as array<struct<start:int,kind:int,end:int,value:string>>)").alias("spans")),
        lambda acc, m: F.struct(
            (acc["at"] + m["gap"] + F.coalesce(m["length"], F.lit(0))).alias("at"),
            F.when(m["match"].isNull(), acc["spans"]).otherwise(F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + m["gap"]).alias("start"), F.lit(kind).alias("kind"),
                (acc["at"] + m["gap"] + m["length"]).alias("end"), m["match"].alias("value"))))).alias("spans")),
        lambda acc: acc["spans"])
    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int,value:string>>)")
    return F.when(F.size(matches) > 0, F.filter(placed, keep)).otherwise(none)


def find_secrets(documents: DataFrame, model: list[float], text: str = "text",
                 threshold: float = 2.0) -> DataFrame:
    """Add ``secrets`` to every row: the places of credentials in its text.

    ``secrets`` lists ``start``, ``kind`` (place in :data:`KINDS`), ``end`` and
    ``value``, ordered by start and kind; places are code points, ends
    exclusive.  Assigned values of at least 12 characters, access keys and
    hexadecimal keys are found by pattern.  Any other unbroken string counts as
    a secret when its log-likelihood ratio under ``model`` exceeds
    ``threshold`` (2: about 7 to 1) and no pattern covers part of it.  NULL and empty texts hold
    no secrets; an input column called ``secrets`` is replaced.
    """
    own = [c for c in documents.columns if c != "secrets"]
    whole = F.coalesce(F.col("_row")[text], F.lit(""))
    found = documents.select(F.struct(*own).alias("_row")).select(
        "_row", _matches(whole, ASSIGNED).alias("_assign"), _matches(whole, ACCESS_KEY).alias("_access"),
        _matches(whole, HEX_KEY).alias("_hex"), _matches(whole, STRING).alias("_string"))
    value = F.regexp_extract
    fixed = found.select("_row", "_string", _located(
        whole, ASSIGNED, F.col("_assign"), 0,
        lambda s: F.length(value(s["value"], ASSIGNED, 1)) >= MIN_ASSIGNED).alias("_assigned"), F.concat(
        _located(whole, ACCESS_KEY, F.col("_access"), 1, lambda s: F.lit(True)),
        _located(whole, HEX_KEY, F.col("_hex"), 2, lambda s: F.lit(True))).alias("_fixed"))

    def unseen(s: Column) -> Column:
        # Access and hexadecimal keys lie within one unbroken string, so the string itself tells.
        keyless = ~s["value"].rlike(f"{ACCESS_KEY}|{HEX_KEY}")
        free = ~F.exists("_assigned", lambda f: (f["start"] < s["end"]) & (s["start"] < f["end"]))
        return keyless & (_ratio(s["value"], model) > threshold) & free

    return fixed.select("_row.*", F.array_sort(F.concat(
        "_assigned", "_fixed", _located(whole, STRING, F.col("_string"), 3, unseen))).alias("secrets"))


def redact_secrets(documents: DataFrame, text: str = "text", mark: str = MARK) -> DataFrame:
    """Replace the places listed in ``secrets`` by ``mark`` and drop that column.

    Overlapping places are replaced together.  Texts without secrets stay as
    they are.
    """
    whole = F.col(text)
    done = F.aggregate(
        "secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda acc, s: F.when(s["start"] >= acc["at"], F.struct(
            s["end"].alias("at"),
            F.concat(acc["text"], F.substring(whole, acc["at"] + 1, s["start"] - acc["at"]),
                     F.lit(mark)).alias("text"))).otherwise(
            F.struct(F.greatest(acc["at"], s["end"]).alias("at"), acc["text"].alias("text"))),
        lambda acc: F.concat(acc["text"], F.substring(whole, acc["at"] + 1, F.char_length(whole))))
    return documents.withColumn(text, F.when(F.size("secrets") > 0, done).otherwise(whole)).drop("secrets")
