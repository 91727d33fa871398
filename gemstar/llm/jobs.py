"""The corpus operators applied to the tables of a data folder.

Every function takes ``(spark, data_dir)``, works on the whole table and
returns one row per document, vector, conversation or piece, with digests in
place of long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemstar.llm import (
    centroids,
    collocations,
    decontamination,
    exact_copies,
    language_model,
    lattice,
    licenses,
    packing,
    secrets,
    sharding,
    simhash,
    toxicity,
)
from gemstar.llm.common import read_table, stored


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards that hold every source in equal proportion."""
    text = F.col("text").cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"))
    return sharding.interleave_shards(docs, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases, tags and labels per document."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", licenses.license_evidence(F.col("text")).alias("found"))
    base = F.filter("found.places", lambda p: p["kind"] == "phrase")
    labels = F.array_sort(F.array_distinct(F.transform("base", lambda p: p["label"])))
    return docs.select("doc_id", "found", base.alias("base")).select(
        "doc_id", "found.n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda p: p["word"])).alias("first_word"),
        F.array_max(F.transform("base", lambda p: p["word"])).alias("last_word"),
        F.concat_ws(",", labels).alias("base_labels"), F.concat_ws(",", "found.labels").alias("labels"),
        "found.score")


def group_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of every vector to near copies (cosine 0.95 or more) and its group."""
    return lattice.group_vectors(read_table(spark, data_dir, "embeddings"), 0.95)


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model that a tenth of them did not train."""
    docs = read_table(spark, data_dir, "documents")
    scores = language_model.score_texts(docs, "crc32(cast(cast(doc_id as string) as binary)) % 10 != 0")
    return scores.select("doc_id", _held_out(10).alias("held_out"), *scores.columns[1:])


def group_near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint per document, and the group of near copies it belongs to."""
    marked = read_table(spark, data_dir, "documents").select(
        "doc_id", simhash.fingerprint(F.col("text"), 3).alias("fingerprint"))
    return simhash.group_fingerprints(stored(marked, "simhash"), 3).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials per document: counts by pattern and a digest of their places."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = secrets.train_string_model(secrets.labelled_strings(docs))
    found = secrets.find_secrets(docs, model).select("doc_id", "secrets")
    names = F.array(*map(F.lit, secrets.KINDS))

    def joined(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))))

    def count(kind: int):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages per document and whether they contaminate it."""
    hits = decontamination.benchmark_hits(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every tokenised document lies in sequences of 4096 tokens."""
    pieces = packing.tokenized_pieces(read_table(spark, data_dir, "documents"), capacity=4096)
    return packing.pack_pieces(pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), 4096)


def _held_out(parts: int):
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Learned from the labelled documents, a fifth of which is held out."""
    labels = read_table(spark, data_dir, "labels").where(~_held_out(5)).select("doc_id", "toxic")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.train_toxicity(docs.join(labels, "doc_id"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of being toxic per document."""
    model = toxicity_model(spark, data_dir)
    return (read_table(spark, data_dir, "documents")
            .select("doc_id", _held_out(5).alias("held_out"),
                    toxicity.toxicity_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def group_equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of equal texts it belongs to, and the one that stays."""
    return exact_copies.find_copies(read_table(spark, data_dir, "documents"))


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with the nearest of 40 centroids."""
    found = centroids.cluster_vectors(read_table(spark, data_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words hold together most."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))
