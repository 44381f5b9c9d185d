"""Registering customer records that arrive on a stream.

Each micro-batch is appended to the records seen so far, and the registry is
extended with the same rules as the batch job (fills, identifiability,
deciding row), applied to the batch and the earlier records that can affect
it.  Extension only hashes ids that are absent from the registry, so entries
stay sticky across batches and restarts.  A batch stores only the entries it
adds; now and then the whole registry is written, and readers start from there.
The batch id versions all tables, so a replayed batch rewrites its own versions
instead of adding entries twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.plans import customers
from vitrine.sources.store import TableStore

SEEN_TABLE = "seen_clientes"
REGISTRY_TABLE = "d_userid"
ADDED_TABLE = "d_userid_novos"


class RegistrationSink:
    def __init__(self, spark: SparkSession, root: str, initial_registry: DataFrame, whole_every: int = 50):
        self.store = TableStore(spark, root)
        self.initial = initial_registry.select("id", "userid")
        self.whole_every = whole_every

    def registry(self, before: str | None = None) -> DataFrame:
        """All entries, or those from before a batch."""
        earlier = lambda table: [v for v in self.store.versions(table) if before is None or v < before]
        whole = earlier(REGISTRY_TABLE)[-1:]
        registry = self.store.read(REGISTRY_TABLE, whole[0]) if whole else self.initial
        added = [self.store.path_of(ADDED_TABLE, v) for v in earlier(ADDED_TABLE) if not whole or v > whole[0]]
        return registry.unionByName(self.store.spark.read.parquet(*added)) if added else registry

    def related_history(self, batch: DataFrame, version: str) -> DataFrame:
        """Earlier records that can affect the batch's ids.

        New ids can only be the batch's own (an earlier record without email
        and CPF can never become identifiable); their CPF fill depends on the
        records sharing their email+name key, and their deciding row on the
        records of the same id.
        """
        seen = self.store.read_versions(SEEN_TABLE, before=version)
        if seen is None:
            return batch
        ids = batch.select("id").distinct()
        same_id = seen.join(ids, "id", "left_semi")
        keys = (same_id.unionByName(batch).select(F.concat("email", "nome").alias("__m"))
                .where(F.col("__m").isNotNull()).distinct())
        same_key = seen.join(keys, F.concat(seen["email"], seen["nome"]) == keys["__m"], "left_semi")
        return same_id.unionByName(same_key).distinct().unionByName(batch)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        version = f"{batch_id:012d}"
        rows = batch.select(*customers.CUSTOMER_COLUMNS)
        registry = self.registry(version)
        extended = customers.assign_user_ids(self.related_history(rows, version), registry)
        new_pairs = extended.join(registry.select("id"), "id", "left_anti")
        self.store.publish(SEEN_TABLE, rows, version=version, keep_definition=False)
        self.store.publish(ADDED_TABLE, new_pairs, version=version, keep_definition=False)
        if (batch_id + 1) % self.whole_every == 0:
            self.store.publish(REGISTRY_TABLE, self.registry(), version=version, keep_definition=False)
