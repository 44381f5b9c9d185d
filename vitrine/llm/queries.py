"""The corpus operators applied to whole tables with production settings.

Every function takes the session and a folder holding one ``<table>.parquet`` per table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (boilerplate, factors, hard_negatives, mixing, packing, periodic_runs, quality_model, quality_rules,
                         secret_scan, sharding, simhash, substrings, vector_search)
from vitrine.session import materialize, share_package_with_workers

SHARDS = 40
NEAR_SHINGLE, NEAR_BITS = 3, 3
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
SEQUENCE_TOKENS = 2048
SITE_LINE_RATIO = 0.3
NEIGHBOURS = 10
REPEATED_BYTES, REPEATED_WORDS = 200, 35
SHORTEST_PERIODIC_RUN = 12
ANCHOR_STEP = 50


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    share_package_with_workers(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_definition(path: str | None = None) -> str:
    """The packing tokenizer's JSON, read once by the driver and sent to the workers."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, shards of nearly equal bytes by length and script.

    The script shows in the bytes a character takes.  Both follow from the text alone, so all its copies share a place.
    """
    docs = table(spark, folder, "documents")
    length = F.octet_length("text")
    dimensions = [F.log2(length + F.lit(1)), length / F.greatest(F.length("text"), F.lit(1))]
    return sharding.shard_documents(docs, SHARDS, dimensions).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that start anywhere else as well."""
    left = substrings.remove_repeated_bytes(table(spark, folder, "documents"), REPEATED_BYTES)
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without sequences of 35 words that start anywhere else as well."""
    left = factors.remove_repeated_words(table(spark, folder, "documents"), REPEATED_WORDS)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicate_groups(table(spark, folder, "documents"), NEAR_SHINGLE, NEAR_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = table(spark, folder, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0), NEIGHBOURS)


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page without the lines that many pages of its host share."""
    pages = materialize(table(spark, folder, "pages").select(
        "page_id", boilerplate.host_of(F.col("url")).alias("host"), boilerplate.visible_text(F.col("html")).alias("text")),
        "visible-text")
    return boilerplate.drop_boilerplate(pages, "host", "text", SITE_LINE_RATIO)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document to reach the sources' target weights."""
    return mixing.mix_sources(table(spark, folder, "documents"), SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from training."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = quality_model.fit(docs, labels.where(~held_out), "quality")
    return quality_model.score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the adaptive quality rules for every document."""
    return quality_rules.judge(table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2,048."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), tokenizer_definition(), SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS)


def periodic_passages(docs: DataFrame) -> DataFrame:
    """Per document, the longest stretch that repeats with a period, and digests of all stretches and of what is left.

    A stretch has at least 12 words and two periods.  The digest of stretches covers one line each of start, length
    and period.
    """
    found = periodic_runs.collapse_periodic_runs(docs, SHORTEST_PERIODIC_RUN)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.col2")).alias("start"),
        F.col("longest.length"), (-F.col("longest.col3")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.col3")).alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Three hard negatives for each of the five best positives of every fiftieth vector, with whole-number scores."""
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % ANCHOR_STEP == 0)
    return found.withColumns({c: F.col(c).cast("long") for c in ("positive_score", "negative_score")})


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts of the fixed kinds, a digest of their places, and all places."""
    found = secret_scan.scan(table(spark, folder, "documents"))
    fixed = F.filter("spans", lambda s: s["kind"] != "guess")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
