"""Benchmark passages inside training documents, found by a prefix-filtered join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gemstar.llm.common import lower_ascii, stored

# Everything in ASCII except digits and letters separates words.
WORD_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The lower-cased words of a text; NULL has none."""
    text = F.coalesce(text, F.lit(""))
    return F.array_remove(F.split(lower_ascii(text), WORD_GAP), "")


def item_windows(benchmark: DataFrame, window: int, item: str, text: str) -> DataFrame:
    """One row per window of ``window`` consecutive words of each benchmark item.

    An item with fewer words is one window; one without words has none.
    """
    items = (benchmark.select(F.col(item).cast("string").alias("item"), words_of(F.col(text)).alias("words"))
             .where(F.size("words") > 0))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (window - 1), F.lit(1)))
    return (items.select("item", "words", F.explode(starts).alias("start"))
            .select("item", F.slice("words", F.col("start"), window).alias("words"))
            .groupBy("words").agg(F.collect_set("item").alias("items"))
            .withColumn("window_id", F.xxhash64("words")))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = 13,
                   key: str = "doc_id", text: str = "text", item: str = "item_id",
                   item_text: str = "text", min_share: float = 0.05) -> DataFrame:
    """How much of every document consists of benchmark windows.

    The words of each window are ordered by how often they occur in the
    documents.  A document that contains the window contains its rarest word,
    so only that word is joined (containment of every word needs a prefix of
    one).  Each place found gives one possible start, which must leave room for
    the whole window in the document; then all words are compared.

    Returns ``key``, the document's ``text_hash``, ``n_words``, ``n_hit``
    (words inside an occurrence of any window), ``items`` (sorted ids, as text,
    of the items that occur) and ``contaminated``, true when at least
    ``min_share`` of the words are hit.  One row per input row, in which
    repeated rows get equal results; NULL and empty texts have no words and no
    hits.  An empty benchmark hits nothing.
    """
    docs = documents.select(F.col(key).alias("id"), F.xxhash64(text).alias("text_hash"),
                            F.col(text).alias("text"))
    windows = stored(item_windows(benchmark, window, item, item_text), "benchmark-windows")
    vocabulary = stored(windows.select(F.explode("words").alias("word")).distinct(),
                        "benchmark-words")
    counts = stored(
        docs.select(F.explode(words_of(F.col("text"))).alias("word"))
        .join(vocabulary, "word").groupBy("word").agg(F.count("*").alias("n")),
        "benchmark-word-counts")

    rarest = Window.partitionBy("window_id", "words").orderBy("n", "word", "at")
    anchors = stored(
        windows.select("window_id", "words", F.posexplode("words").alias("at", "word"))
        .join(counts, "word").withColumn("rank", F.row_number().over(rarest))
        .where("rank = 1")
        .select("word", "at", "window_id", F.size("words").alias("length")),
        "benchmark-anchors")

    exploded = docs.select("id", "text_hash", words_of(F.col("text")).alias("words")).select(
        "id", "text_hash", F.size("words").alias("n_words"), F.posexplode("words").alias("place", "word"))
    start = F.col("place") - F.col("at")
    possible = stored(
        exploded.join(anchors, "word")
        .where((start >= 0) & (start + F.col("length") <= F.col("n_words")))
        .select("id", "text_hash", F.struct(start.alias("start"), "length", "window_id").alias("place"))
        .groupBy("id", "text_hash").agg(F.collect_set("place").alias("places"))
        .select(F.col("id").alias("of_id"), F.col("text_hash").alias("of_hash"), "places"),
        "benchmark-places")

    def cut(place: Column) -> Column:
        return F.struct(place["start"].alias("start"), place["length"].alias("length"),
                        place["window_id"].alias("window_id"),
                        F.slice("words", place["start"] + 1, place["length"]).alias("found"))

    same = F.col("id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_hash"))
    read = stored(
        docs.join(possible, same, "left")
        .select("id", "text_hash", words_of(F.col("text")).alias("words"), "places")
        .select("id", "text_hash", F.size("words").cast("long").alias("n_words"),
                F.transform("places", cut).alias("places")),
        "benchmark-read")

    found = (read.where("places is not null").dropDuplicates(["id", "text_hash"])
             .select("id", "text_hash", F.explode("places").alias("place"))
             .select("id", "text_hash", "place.*")
             .join(windows.select("window_id", "words", "items"), "window_id")
             .where(F.col("found") == F.col("words")))
    hits = found.groupBy(F.col("id").alias("of_id"), F.col("text_hash").alias("of_hash")).agg(
        F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, s: F.struct(
            F.greatest(a["end"], s["end"]).alias("end"),
            (a["n"] + F.greatest(s["end"] - F.greatest(a["end"], s["start"]), F.lit(0))).alias("n")),
        lambda a: a["n"])
    hits = hits.select("of_id", "of_hash", covered.alias("n_hit"), "items")
    return (read.select("id", "text_hash", "n_words").join(hits, same, "left")
            .select(F.col("id").alias(key), "text_hash", "n_words",
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"))
            .withColumn("contaminated", (F.col("n_hit") > 0)
                        & (F.try_divide("n_hit", "n_words") >= min_share)))
