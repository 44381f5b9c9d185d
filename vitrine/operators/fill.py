"""Fill and carry known values along an order inside groups, however many rows one group has.

Group fill: within a group (rows sharing ``key``) and a total row ``order``, a null in a fill column takes the value
of the nearest *later* row that has one; when no later row has one it takes the value of the latest earlier row.
Known values are never overwritten.  Rows with a null key pass through unchanged and never lend or receive values.

Most groups are filled by one window each, in a single shuffle of the rows that have a key.  One huge group (a placeholder
key can hold a large share of all rows, all with one timestamp) never lands in one task:

1. Rows are dealt into ranges of key, order and a row number, so a group spans as many ranges as its size asks for.
   A running window per key and range gives each row the nearest known value inside its range.
2. A summary with one row per key and range holds the first and last known values.  A scan over a key's ranges, which
   are at most as many as the tasks of a shuffle, carries values from one range to the next.

Each level uses only running or whole-partition frames, so the cost is linear in the group size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.ordering import sort_exprs
from vitrine.session import materialize

# A key with at least this share of the rows is frequent; its rows are dealt into ranges.
FREQUENT_SHARE = 0.02


def _order_struct(order):
    """A struct that sorts like ``order`` (ascending, nulls last)."""
    parts = []
    for i, (name, ascending) in enumerate(order):
        if not ascending:
            raise ValueError("values are carried along an ascending order")
        parts += [F.col(name).isNull().alias(f"n{i}"), F.col(name).alias(f"v{i}")]
    return F.struct(*parts)


def carry_known(df: DataFrame, key: Column | str, columns: list[str], order, backwards: bool = False) -> DataFrame:
    """``df`` with the nearest known value of each column from the rows before, as ``__near_<column>``.

    With ``backwards`` it comes from the rows after.  ``__latest_<column>`` is the last known value of the whole group.
    Both are null for rows with a null key.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    # Ranges come from a sample, so the rows are stored with the range they went to.
    dealt = materialize(df.select("*", key_col.alias("__key"), F.monotonically_increasing_id().alias("__row"))
                        .repartitionByRange("__key", *sort_exprs(order), "__row")
                        .withColumn("__range", F.spark_partition_id()).drop("__row"), "ranges")
    along = Window.partitionBy("__key", "__range").orderBy(*sort_exprs(order, reverse=backwards))
    inside = along.rowsBetween(Window.unboundedPreceding, -1)
    near = dealt.select("*", *[F.last(c, ignorenulls=True).over(inside).alias(f"__inside_{c}") for c in columns])
    known = lambda c: F.when(F.col(c).isNotNull(), _order_struct(order))
    edge = F.min_by if backwards else F.max_by
    summary = dealt.where(F.col("__key").isNotNull()).groupBy("__key", "__range").agg(
        *[edge(c, known(c)).alias(f"__edge_{c}") for c in columns],
        *[F.max_by(c, known(c)).alias(f"__last_{c}") for c in columns])
    ranges = Window.partitionBy("__key").orderBy(F.desc("__range") if backwards else F.asc("__range"))
    before = ranges.rowsBetween(Window.unboundedPreceding, -1)
    every = ranges.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    latest = F.first if backwards else F.last
    carried = summary.select(
        "__key", "__range",
        *[F.last(f"__edge_{c}", ignorenulls=True).over(before).alias(f"__before_{c}") for c in columns],
        *[latest(f"__last_{c}", ignorenulls=True).over(every).alias(f"__latest_{c}") for c in columns])
    # The rows keep the partitioning of their window; only the summaries move.  Rows without a key match none.
    joined = near.join(carried, ["__key", "__range"], "left")
    keyed = F.col("__key").isNotNull()
    return joined.select(
        *df.columns, *[F.when(keyed, F.coalesce(f"__inside_{c}", f"__before_{c}")).alias(f"__near_{c}") for c in columns],
        *[f"__latest_{c}" for c in columns])


def frequent_keys(df: DataFrame, key: Column) -> list:
    """The keys with at least ``FREQUENT_SHARE`` of the rows that have a key; at most ``1 / FREQUENT_SHARE`` of them."""
    keys = df.select(key.alias("__key")).where(F.col("__key").isNotNull())
    likely = keys.freqItems(["__key"], FREQUENT_SHARE).first()[0] or []  # some too many, never too few
    if not likely:
        return []
    counts = keys.groupBy(F.when(F.col("__key").isin(likely), F.col("__key")).alias("__key")).count().collect()
    total = sum(r["count"] for r in counts)
    return [r["__key"] for r in counts if r["__key"] is not None and r["count"] >= FREQUENT_SHARE * total]


def group_fill(df: DataFrame, key: Column | str, columns: list[str], order) -> DataFrame:
    """Fill nulls from the next later known value of the group, else from the latest earlier one.

    ``df`` is read several times, so a costly one should be stored.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    frequent = frequent_keys(df, key_col)
    common = key_col.isin(frequent) if frequent else F.lit(False)
    out = df.where(key_col.isNull()).unionByName(
        group_fill_single_window(df.where(key_col.isNotNull() & ~common), key, columns, order))
    if not frequent:
        return out
    carried = carry_known(df.where(common), key, columns, order, backwards=True)
    return out.unionByName(carried.select(*[F.coalesce(c, f"__near_{c}", f"__latest_{c}").alias(c) if c in columns else F.col(c)
                                            for c in df.columns]))


def group_fill_single_window(df: DataFrame, key: Column | str, columns: list[str], order) -> DataFrame:
    """The same fill with one window per group, for groups that fit one task."""
    key_col = F.col(key) if isinstance(key, str) else key
    staged = df.withColumn("__key", key_col)
    w = Window.partitionBy("__key").orderBy(*sort_exprs(order, reverse=True))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = staged
    for c in columns:
        out = out.withColumn(c, F.when(F.col("__key").isNull(), F.col(c)).otherwise(
            F.coalesce(F.col(c), F.last(c, ignorenulls=True).over(running),
                       F.first(c, ignorenulls=True).over(whole))))
    return out.drop("__key")
