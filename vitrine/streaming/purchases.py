"""Streaming purchase fact and purchase-feed monitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.contracts import enrich_contracts
from vitrine.operators.rekey import rekey
from vitrine.operators.survivors import keep_first
from vitrine.plans import facts, reports
from vitrine.sources.store import TableStore

# Survivor of a transaction id: the first to arrive, i.e. least load time,
# then the fact order.
ARRIVAL_ORDER = [("carregado_em", True)] + facts.FACT_ORDER


def purchases_stream(stream: DataFrame, contratos: DataFrame, registry: DataFrame) -> DataFrame:
    """Recent purchases re-keyed and contract-enriched, row by row (no state)."""
    cols = ["transacaoid", "id", "loja", "data", "origem", "valor", "empreendimento", "contrato",
            "campanhaid", "carregado_em"]
    return enrich_contracts(rekey(facts.purchases_since(stream).select(*cols), registry), contratos)


class FirstArrivalSink:
    """``foreachBatch`` sink that appends each transaction id's first arrival once.

    A batch is reduced to one row per id (least load time first); ids seen by
    earlier batches are dropped.  The ids seen so far are the dedupe state, an
    append-only key log kept in ``state_root`` inside the stream's checkpoint
    folder: a batch scans only that key column against a broadcast of its own
    keys, so history is read but never shuffled.  The batch id names the
    version written to both the fact and the key log, so a replayed batch
    rewrites its own rows instead of appending them twice.
    """

    KEY_LOG = "seen_transaction_ids"

    def __init__(self, spark: SparkSession, root: str, state_root: str, table: str = "f_transacoes"):
        self.store = TableStore(spark, root)
        self.state = TableStore(spark, state_root)
        self.table = table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        version = f"{batch_id:012d}"
        first = keep_first(batch, ["transacaoid"], ARRIVAL_ORDER)
        history = self.state.read_versions(self.KEY_LOG, before=version)
        if history is not None:
            keys = first.select(F.col("transacaoid").alias("__k"))
            seen = history.join(keys, F.col("transacaoid").eqNullSafe(F.col("__k")), "left_semi")
            first = first.join(seen.select(F.col("transacaoid").alias("__seen")),
                               F.col("transacaoid").eqNullSafe(F.col("__seen")), "left_anti")
        out = facts.with_value_bands(first).select(*facts.FACT_COLUMNS)
        self.store.publish(self.table, out, version=version, keep_definition=False)
        written = self.store.read(self.table, version).select("transacaoid")
        self.state.publish(self.KEY_LOG, written, version=version, keep_definition=False)

    def read(self) -> DataFrame:
        return self.store.read_versions(self.table)


def venue_sales_hourly_stream(stream: DataFrame) -> DataFrame:
    """Hourly count and spend per venue; no watermark, so late rows still update their hour."""
    return reports.venue_sales_hourly(stream)


def late_arrivals_stream(stream: DataFrame) -> DataFrame:
    return reports.late_arrivals(stream)
