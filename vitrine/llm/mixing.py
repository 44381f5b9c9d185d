"""Mix sources to target weights by thresholds on a hash of each document's id.

Every source has a token budget.  Documents are taken whole: each as many times as the budget covers the whole
source, and once more where the hash of the id lies below the source's threshold.  Thresholds come from nested
histograms of tokens by hash, so no source is sorted, and a larger budget always takes a superset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import words
from vitrine.llm.cuts import KEY_BITS, weighted_cuts
from vitrine.operators.ranking import global_position
from vitrine.session import materialize

MAX_REPEATS = 3


def source_targets(sizes: DataFrame, weights: list[float], max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sizes(source, source_size)`` -> the same rows with each source's ``target``.

    Sources in code point order, null last, take the weights in turn and share the total size in proportion.
    No target exceeds ``max_repeats`` times its source; what is cut off is shared among the others, again by
    weight, until none is above.
    """
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        F.pmod(F.col("position") - 1, F.lit(len(weights))).cast("int") + 1)
    weighed = materialize(global_position(sizes, [("source", True)]).select(
        "source", "source_size", turn.alias("weight"),
        (F.col("source_size") * F.lit(float(max_repeats))).alias("most")), "mix-sources")
    share, full = 0.0, -1
    while True:
        capped = F.col("most") < F.col("weight") * F.lit(share)
        now = weighed.agg(F.sum("source_size").alias("total"), F.sum(F.when(capped, F.col("most"))).alias("fixed"),
                          F.sum(F.when(~capped, F.col("weight"))).alias("free"),
                          F.count(F.when(capped, 1)).alias("full")).first()
        if now["full"] == full or not now["free"]:
            break
        full, share = now["full"], (now["total"] - (now["fixed"] or 0.0)) / now["free"]
    return weighed.select("source", "source_size", F.least(F.col("weight") * F.lit(share), "most").alias("target"))


def mix_plan(rows: DataFrame, weights: list[float], max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``rows(source, size, key)`` -> per source its size, target, whole copies and the key below which one is added.

    The columns are ``__grp`` (see ``source_key``), ``source_size``, ``target``, ``__whole`` and ``__cut``.
    """
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = materialize(targets.select(source_key(F.col("source")).alias("__grp"), "source_size", "target",
                                      whole.cast("int").alias("__whole")), "mix-plan")
    rest = plan.select(F.col("__grp").alias("grp"), (F.col("target") - F.col("__whole") * F.col("source_size")).alias("budget"),
                       F.lit(0.0).alias("slack"), F.lit(0).alias("low"), F.lit(2 ** KEY_BITS - 1).alias("high"))
    cuts = weighted_cuts(rows.select(source_key(F.col("source")).alias("grp"), "key", "size"), rest.where("budget > 0"))
    return materialize(plan.join(cuts, F.col("__grp") == F.col("grp"), "left").drop("grp").withColumnRenamed("cut", "__cut"),
                       "mix-cuts")


def hash_key(id_column: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(id_column)), 64 - KEY_BITS)


def copies(key: Column) -> Column:
    """How often a document with this hash key is taken, given its source's plan."""
    return F.col("__whole") + F.coalesce(key < F.col("__cut"), F.lit(False)).cast("int")


def sized_rows(docs: DataFrame, id_column: str, source_column: str, text_column: str) -> DataFrame:
    return materialize(docs.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
        F.size(words(F.col(text_column))).cast("long").alias("size"), hash_key(id_column).alias("key")), "mix-rows")


def mix_sources(docs: DataFrame, weights: list[float], id_column: str = "doc_id", source_column: str = "source",
                text_column: str = "text", max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often the mix takes each document.

    Returns the id, ``size`` in words, ``source_size``, ``target`` and ``copies`` (0 to ``max_repeats``), one row per
    input row.  Documents without a source form a source of their own; null and empty texts have size 0.  The
    outcome depends on ids, texts and sources alone, so reruns agree; rows of a source that share an id are taken
    alike.  An empty table gives no rows.
    """
    rows = sized_rows(docs, id_column, source_column, text_column)
    plan = mix_plan(rows, weights, max_repeats)
    return rows.join(plan, source_key(F.col("source")) == F.col("__grp")).select(
        "doc_id", "size", "source_size", "target", copies(F.col("key")).alias("copies"))


def repeat_documents(docs: DataFrame, weights: list[float], id_column: str = "doc_id", source_column: str = "source",
                     text_column: str = "text", max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed table itself: each row of ``docs`` as often as the mix takes it, with the same columns."""
    plan = mix_plan(sized_rows(docs, id_column, source_column, text_column), weights, max_repeats).select(
        "__grp", "__whole", "__cut")
    rows = docs.select(F.struct("*").alias("doc"), source_key(F.col(source_column)).alias("grp"), hash_key(id_column).alias("key"))
    taken = rows.join(plan, F.col("grp") == F.col("__grp")).withColumn("copies", copies(F.col("key"))).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def source_key(source: Column) -> Column:
    """A text that is never null and tells a missing source from every named one."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))
