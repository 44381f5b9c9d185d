"""The persistent id -> userid registry.

Entries are sticky: an id keeps the userid it first received even when its
record later gains a CPF, and entries are never removed.  Extending the
registry only hashes ids that are not in it yet (an anti-join), so a rerun on
its own output adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.identity import hash_user_id
from vitrine.operators.ordering import sort_exprs


def new_registry_pairs(records: DataFrame, registry: DataFrame, order,
                       key_column: str = "identity_key") -> DataFrame:
    """One ``(id, userid)`` pair per id of ``records`` absent from ``registry``.

    ``records`` carries ``id``, ``cpf`` and the identity key.  When an id has
    several rows, the deciding row is the last in ``order`` among its rows
    without a CPF, else among all its rows.
    """
    fresh = records.join(registry.select("id"), "id", "left_anti")
    w = Window.partitionBy("id").orderBy(F.col("cpf").isNull().desc(), *sort_exprs(order, reverse=True))
    deciding = fresh.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1)
    return deciding.select("id", hash_user_id(F.col(key_column)).alias("userid"))


def extend_registry(registry: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """Existing pairs unchanged plus the new ones."""
    return registry.select("id", "userid").unionByName(new_pairs.select("id", "userid"))


def upsert(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``updates`` replace target rows with the same keys; the rest stay."""
    kept = target.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates.select(*target.columns))
