"""Store-contract enrichment of purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


CONTRACT_COLUMNS = ["rede", "categoria", "ramo"]


def enrich_contracts(facts: DataFrame, contracts: DataFrame) -> DataFrame:
    """Left join on venue and contract, where a null key matches a null key.

    A purchase matching several contract rows appears once per match.
    """
    c = contracts.select(F.col("ue").alias("__ue"), F.col("contrato").alias("__contrato"),
                         *CONTRACT_COLUMNS)
    cond = (F.col("empreendimento").eqNullSafe(F.col("__ue"))
            & F.col("contrato").eqNullSafe(F.col("__contrato")))
    return facts.join(c, cond, "left").drop("__ue", "__contrato")
