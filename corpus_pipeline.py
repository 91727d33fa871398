"""Raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which
:func:`run` writes to the shared folder and hands to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemstar.llm import decontamination, jobs, packing, secrets, simhash, toxicity
from gemstar.llm.common import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model finds ordinary."""
    model = jobs.toxicity_model(spark, data_dir)
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of every group of near copies."""
    marked = stored(docs.select("doc_id", simhash.fingerprint(F.col("text"), 3).alias("fingerprint")), "simhash")
    copies = simhash.group_fingerprints(marked, 3).where("component_id < doc_id").select("doc_id")
    return docs.join(stored(copies, "near-copies"), "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents of which benchmark passages make up less than a twentieth."""
    hits = decontamination.benchmark_hits(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(stored(hits.where("contaminated").select("doc_id"), "contaminated"), "doc_id", "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep every document, with a mark in place of each credential."""
    model = secrets.train_string_model(secrets.labelled_strings(docs))
    clean = secrets.redact_secrets(secrets.find_secrets(docs, model))
    return clean.withColumn("n_chars", F.when(
        F.contains("text", F.lit(secrets.MARK)), F.char_length("text").cast("long")).otherwise(F.col("n_chars")))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids, in pieces with their places in sequences of 4096."""
    return packing.pack_pieces(packing.tokenized_pieces(docs, capacity=4096), 4096)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
