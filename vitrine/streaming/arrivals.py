"""Registering customer records in the order in which they arrive.

A record gets its userid from what was known when it arrived: its CPF, else the latest earlier CPF of a record with the
same email and name, else email and name, else its id.  Later records never change an entry.  Records arrive in record
order, so how a stream cuts them into batches makes no difference: a batch looks at its own earlier records first and
then at the stored last CPF of each email and name.

Both stored tables are logs of what each batch added, under the batch's number.  A batch that is repeated after a
failure reads what was there before it and rewrites its own part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.identity import hash_user_id, match_key
from vitrine.operators.fill import carry_known
from vitrine.operators.survivors import keep_first
from vitrine.plans.customers import CUSTOMER_COLUMNS, RECORD_ORDER, identifiable, with_identity_key
from vitrine.streaming.sinks import BatchLog


class ArrivalRegistry:
    """``foreachBatch`` target that extends a registry by the records of each batch."""

    def __init__(self, spark: SparkSession, root: str, initial: DataFrame):
        self.initial = initial.select("id", "userid")
        self.pairs = BatchLog(spark, root, "d_userid_novos")
        self.cpfs = BatchLog(spark, root, "ultimo_cpf", "match_key")

    def registry(self, before: str | None = None) -> DataFrame:
        """All pairs, or those from before a batch."""
        added = self.pairs.read(before)
        return self.initial if added is None else self.initial.unionByName(added.select("id", "userid"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        version = f"{batch_id:012d}"
        rows = batch.select(*CUSTOMER_COLUMNS).withColumn("match_key", match_key(F.col("email"), F.col("nome")))
        carried = carry_known(rows, "match_key", ["cpf"], RECORD_ORDER)
        stored = self.cpfs.read(version)
        if stored is None:
            known = carried.withColumn("stored", F.lit(None).cast("string"))
        else:
            known = carried.join(stored.select("match_key", F.col("cpf").alias("stored")), "match_key", "left")
        records = identifiable(known.withColumn("cpf", F.coalesce("cpf", "__near_cpf", "stored")))
        fresh = keep_first(records.join(self.registry(version).select("id"), "id", "left_anti"), ["id"], RECORD_ORDER)
        self.pairs.append(with_identity_key(fresh).select("id", hash_user_id(F.col("identity_key")).alias("userid")), version)
        self.cpfs.append(carried.where(F.col("__latest_cpf").isNotNull())
                         .groupBy("match_key").agg(F.first("__latest_cpf").alias("cpf")), version)
