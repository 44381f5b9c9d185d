"""Survivor selection: one row per key under an explicit order.

``row_number() == 1`` over a key lets Spark insert a partial
``WindowGroupLimit`` before the shuffle, so every map task forwards at most
one row per key: a key holding a large share of the rows costs no more in the
shuffle than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.ordering import sort_exprs


def keep_first(df: DataFrame, keys: list[str], order) -> DataFrame:
    """The first row per key in ``order``; all null keys together form one key."""
    w = Window.partitionBy(*keys).orderBy(*sort_exprs(order))
    return (df.withColumn("__rank", F.row_number().over(w))
              .where(F.col("__rank") == 1).drop("__rank"))
