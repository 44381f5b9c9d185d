"""Re-keying source records through the identity registry.

The registry has one row per source id and grows with the data, so it is
never broadcast by a hint.  A source id can hold a large share of the fact rows
(a counter customer, say): ``spread_rekey`` deals the rows of such ids over many
tasks, elsewhere adaptive execution splits the shuffle partition they fall into.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# An id with at least this share of a table's rows is frequent; its rows are dealt into this many parts.
FREQUENT_SHARE, PARTS = 0.01, 64


def _registry(registry: DataFrame) -> DataFrame:
    return registry.select(F.col("id").alias("__rid"), F.col("userid").alias("__userid"))


def _key(key: Column | str) -> Column:
    return F.col(key) if isinstance(key, str) else key


def attach_user_id(df: DataFrame, registry: DataFrame, key: Column | str = "id") -> DataFrame:
    """Every row with its registry userid appended, null when unregistered."""
    out = df.join(_registry(registry), _key(key) == F.col("__rid"), "left")
    return out.drop("__rid").withColumnRenamed("__userid", "userid")


def rekey(df: DataFrame, registry: DataFrame, key: Column | str = "id",
          drop: tuple[str, ...] = ("id",)) -> DataFrame:
    """Replace the source id by its userid (last column); unmatched rows are dropped."""
    out = df.join(_registry(registry), _key(key) == F.col("__rid")).drop("__rid", *drop)
    return out.withColumnRenamed("__userid", "userid")


def spread_rekey(df: DataFrame, registry: DataFrame, key: str = "id") -> DataFrame:
    """``rekey`` for a stored table in which few ids hold many rows.

    Ids are counted first (``freqItems`` may name a few too many, never too few).  Frequent ones have a registry entry
    for each part, and each of their rows goes to one part, so no task gets all rows of an id.
    """
    frequent = df.where(F.col(key).isNotNull()).freqItems([key], FREQUENT_SHARE).first()[0] or []
    if not frequent:
        return rekey(df, registry, key, (key,))
    parts = F.when(F.col("__rid").isin(frequent), F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    entries = _registry(registry).withColumn("__entry", F.explode(parts))
    part = F.when(F.col(key).isin(frequent), F.pmod(F.monotonically_increasing_id(), F.lit(PARTS))).otherwise(0).cast("int")
    out = df.withColumn("__part", part).join(entries, (F.col(key) == F.col("__rid")) & (F.col("__part") == F.col("__entry")))
    return out.drop("__rid", "__part", "__entry", key).withColumnRenamed("__userid", "userid")


def unmatched(df: DataFrame, registry: DataFrame, key: Column | str = "id") -> DataFrame:
    """Rows whose key is null or has no registry entry."""
    key_col = _key(key)
    reg = registry.select(F.col("id").alias("__rid"))
    return df.join(reg, key_col == reg["__rid"], "left_anti")
