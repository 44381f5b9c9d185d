"""Global positions without moving all rows to one task."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.ordering import sort_exprs
from vitrine.session import ensure_checkpoint_dir, materialize


def global_position(df: DataFrame, order, name: str = "position", partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... along a total ``order``.

    Rows are range-partitioned on the order and numbered inside each
    partition; a tiny table of per-partition counts gives each partition its
    offset.  The range-partitioned rows are written once so both uses see the same
    partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, *sort_exprs(order))
                         .withColumn("__pid", F.spark_partition_id()), "ranked")
    counts = ranged.groupBy("__pid").agg(F.count("*").alias("__n"))
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(
        Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset"))
    local = ranged.withColumn("__local", F.row_number().over(
        Window.partitionBy("__pid").orderBy(*sort_exprs(order))))
    out = local.join(F.broadcast(offsets), "__pid")
    return out.withColumn(name, (F.col("__offset") + F.col("__local")).cast("long")).drop(
        "__pid", "__local", "__offset")


def global_rank(df: DataFrame, order, name: str = "rank", partitions: int | None = None) -> DataFrame:
    """SQL ``rank()`` over the whole table: 1 + the number of rows strictly before.

    Only the distinct sort keys are ordered, each weighted by its rows, so a value that very many rows share is
    one row there; its rank is joined back.  Also adds ``__total``, the table's row count.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [c for c, _ in order]
    values = df.groupBy(*keys).agg(F.count("*").alias("__rows"))
    ranged = materialize(values.repartitionByRange(n, *sort_exprs(order))
                         .withColumn("__pid", F.spark_partition_id()), "ranked")
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("__pid").agg(F.sum("__rows").alias("__n")).select(
        "__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
        F.sum("__n").over(Window.partitionBy()).alias("__total"))
    earlier = Window.partitionBy("__pid").orderBy(*sort_exprs(order)).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("__local", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)))
    ranks = local.join(F.broadcast(offsets), "__pid").select(
        *[F.col(c).alias(f"__key_{c}") for c in keys],
        (1 + F.col("__offset") + F.col("__local")).cast("long").alias(name), "__total")
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"__key_{c}")) for c in keys])
    return df.join(ranks, same).drop(*[f"__key_{c}" for c in keys])
