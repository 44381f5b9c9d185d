"""Weighted cut points found from nested histograms, without sorting rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import materialize

# Keys are longs from 0 to 2**62 - 1.
KEY_BITS = 62
DIGIT_BITS = 12


def weighted_cuts(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per group, the key below which the sizes add up to the group's budget.

    ``rows(grp, key, size)`` are the weighted keys.  ``budgets(grp, budget, slack, low, high)`` says what each
    group should get, less than its total, by how much it may miss, and where its keys lie; ``grp`` is never
    null.  A round sums sizes in a few thousand buckets between ``low`` and ``high`` and goes on inside the bucket
    where the budget ends, until that bucket weighs no more than the slack or holds a single row or key.
    Returns ``(grp, cut)``: rows with ``key < cut`` fit the budget, with the last bucket on the nearer side.
    """
    state = budgets.select("grp", "budget", "slack", F.col("low").cast("long"), F.col("high").cast("long"),
                           F.lit(0.0).alias("below"), F.lit(0.0).alias("weight"), F.lit(False).alias("done"))
    running = Window.partitionBy("g").orderBy("digit").rowsBetween(Window.unboundedPreceding, 0)
    while True:
        left = state.where(~F.col("done")).select(
            F.col("grp").alias("g"), "low", "high", "below", "budget", "slack",
            F.greatest(F.lit(0), F.ceil(F.log2(F.col("high") - F.col("low") + 1)).cast("int") - DIGIT_BITS).alias("skip"))
        sums = (rows.join(left.select("g", "low", "high", "skip"), (F.col("grp") == F.col("g"))
                          & F.col("key").between(F.col("low"), F.col("high")))
                .groupBy("g", F.expr("shiftright(key - low, skip)").alias("digit"))
                .agg(F.sum("size").cast("double").alias("w"), F.count("*").alias("n"),
                     F.min("key").alias("first"), F.max("key").alias("last")))
        bucket = F.struct("first", "last", "w", "n", "upto")
        ends = (sums.withColumn("upto", F.sum("w").over(running)).join(left.select("g", "below", "budget", "slack"), "g")
                .where(F.col("below") + F.col("upto") > F.col("budget"))
                .groupBy("g", "below", "budget", "slack").agg(F.min_by(bucket, "digit").alias("b")))
        found = ends.select(
            F.col("g").alias("grp"), "budget", "slack", F.col("b.first").alias("low"), F.col("b.last").alias("high"),
            (F.col("below") + F.col("b.upto") - F.col("b.w")).alias("below"), F.col("b.w").alias("weight"),
            ((F.col("b.w") <= F.col("slack")) | (F.col("b.n") == 1) | (F.col("b.first") == F.col("b.last"))).alias("done"))
        state = materialize(state.where("done").unionByName(found).coalesce(1), "cuts")
        if state.where(~F.col("done")).isEmpty():
            break
    takes_last = F.col("below") + F.col("weight") - F.col("budget") < F.col("budget") - F.col("below")
    return state.select("grp", F.when(takes_last, F.col("high") + 1).otherwise(F.col("low")).alias("cut"))
