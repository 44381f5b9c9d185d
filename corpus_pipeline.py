"""From raw documents to packed training sequences: filter, clean, deduplicate, mix, pack.

Every stage takes ``(spark, docs, sf_dir)`` and returns a table that the next one reads; all but the last return the
columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import boilerplate, mixing, packing, quality_rules, simhash
from vitrine.llm.queries import NEAR_BITS, NEAR_SHINGLE, SEQUENCE_TOKENS, SOURCE_WEIGHTS, table, tokenizer_definition
from vitrine.session import materialize

# Share of a source's documents that hold a line, above which the line is boilerplate.
SOURCE_LINE_RATIO = 0.02
# A line may be on so many standard deviations more documents by chance; this matters in small sources.
SOURCE_LINE_SPREAD = 3.0


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the adaptive quality rules reject, each row by its own text, language and source."""
    rows = docs.select(F.struct("*").alias("doc"), row_hash(docs).alias("row"), "text", "lang", "source")
    rejected = quality_rules.judge(rows, "row").where(~F.col("kept")).select(F.col("doc_id").alias("row")).distinct()
    return rows.join(rejected, "row", "left_anti").select("doc.*")


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out of texts that many documents of the same source share; no document goes.

    Near duplicates count as one document, so a text does not lose its lines to its own copies.
    """
    cleaned = boilerplate.drop_boilerplate(docs, "source", "text", SOURCE_LINE_RATIO,
                                           spread=SOURCE_LINE_SPREAD, counted=one_of_each_group(docs))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every near-duplicate group."""
    return one_of_each_group(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source comes near its target share."""
    return mixing.repeat_documents(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all tokens in sequences of fixed length."""
    return packing.pack(packing.token_pieces(docs, tokenizer_definition(), SEQUENCE_TOKENS), SEQUENCE_TOKENS)


def row_hash(docs: DataFrame) -> Column:
    """A number that tells different rows apart; wholly equal rows share it."""
    return F.xxhash64(*[x for c in docs.columns for x in (F.col(c), F.col(c).isNull())])


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The row with the smallest id of every near-duplicate group; rows without an id come last.

    Rows that share the id are ordered by a hash of all columns, and of wholly equal rows one stays.  Only ids and
    hashes are grouped; texts move for equal rows alone.
    """
    marked = docs.select(F.struct("*").alias("doc"), row_hash(docs).alias("row"), "doc_id", "text")
    groups = simhash.near_duplicate_groups(marked, NEAR_SHINGLE, NEAR_BITS, "row").groupBy(
        F.col("doc_id").alias("row"), F.col("component_id").alias("group")).agg(F.count("*").alias("n"))
    rows = materialize(groups.join(marked.select("row", "doc_id").distinct(), "row"), "group-rows")
    first = rows.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    chosen = first.select("first.row")
    equal = rows.where("n > 1").join(chosen, "row", "left_semi").select("row")
    others = rows.join(chosen, "row", "left_anti").select("row")
    single = marked.join(others.union(equal), "row", "left_anti")
    repeated = marked.join(equal, "row", "left_semi").dropDuplicates(["row"])
    return single.union(repeated).select("doc.*")


STAGES = [
    ("quality_rules", keep_good_text),
    ("line_dedup", drop_common_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written as Parquet and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
