"""Wi-Fi visits from a stream of connections.

A visit is a maximal run of a device's connections at one venue in which each
connection starts less than 30 minutes after the previous one.  The visits
table is the state: new connections are merged with the stored visits of
their device and venue, which may join two earlier visits, and that key's
rows are replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.streaming.sinks import KeyedVersions

VISIT_GAP = dt.timedelta(minutes=30)


def merge_segments(segments: DataFrame) -> DataFrame:
    """Visits from ``(id, empreendimento, first, last, sessions)`` runs, by gaps and islands.

    Runs are sorted by their first connection per key; a run starts a new
    visit when its first connection is at least 30 minutes after the latest
    connection of the runs before it.  Uses running frames only.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("id", "empreendimento").orderBy("first", "last")
    latest_before = F.max("last").over(w.rowsBetween(Window.unboundedPreceding, -1))
    new_visit = (latest_before.isNull() | (F.col("first") >= latest_before + F.expr("INTERVAL 30 MINUTES"))).cast("int")
    numbered = segments.withColumn("__new", new_visit).withColumn(
        "__visit", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("id", "empreendimento", "__visit").agg(
        F.min("first").alias("visit_start"), (F.max("last") + F.expr("INTERVAL 30 MINUTES")).alias("visit_end"),
        F.sum("sessions").cast("long").alias("sessions")).drop("__visit")


def connections(df: DataFrame) -> DataFrame:
    """Connections usable for visits: known device and start time."""
    return df.where(F.col("id").isNotNull() & F.col("started").isNotNull()).select("id", "empreendimento", "started")


class VisitSink:
    """``foreachBatch`` sink keeping the visits table up to date.

    The devices touched by a batch have their stored visits turned back into
    runs and merged with the new connections; only those devices' visits are
    written, as a version named by the batch id (see ``KeyedVersions``), so a
    replayed batch rewrites its own version.
    """

    KEYS = ["id", "empreendimento"]

    def __init__(self, spark: SparkSession, root: str, table: str = "wifi_visits"):
        self.log = KeyedVersions(spark, root, table, self.KEYS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        version = f"{batch_id:012d}"
        new = connections(batch).select(*self.KEYS, F.col("started").alias("first"), F.col("started").alias("last"),
                                        F.lit(1).cast("long").alias("sessions"))
        touched = new.select(*self.KEYS).distinct()
        stored = self.log.current(before=version, only=touched)
        if stored is not None:
            runs = stored.select(*self.KEYS, F.col("visit_start").alias("first"),
                                 (F.col("visit_end") - F.expr("INTERVAL 30 MINUTES")).alias("last"), "sessions")
            new = new.unionByName(runs)
        self.log.write(merge_segments(new), version)

    def read(self) -> DataFrame:
        return self.log.current()


def wifi_visits_batch(sessions: DataFrame) -> DataFrame:
    """The same visits computed over a whole table with window functions (gaps and islands).

    Written independently of ``merge_segments`` (lag instead of runs), as a
    cross-check of the streaming result.
    """
    from pyspark.sql import Window
    rows = sessions.where(F.col("id").isNotNull() & F.col("started").isNotNull()).select(
        "id", "empreendimento", "started")
    w = Window.partitionBy("id", "empreendimento").orderBy("started")
    prev = F.lag("started").over(w)
    new_visit = (prev.isNull() | (F.col("started") >= prev + F.expr("INTERVAL 30 MINUTES"))).cast("int")
    numbered = rows.withColumn("__new", new_visit).withColumn("__visit", F.sum("__new").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("id", "empreendimento", "__visit").agg(
        F.min("started").alias("visit_start"),
        (F.max("started") + F.expr("INTERVAL 30 MINUTES")).alias("visit_end"),
        F.count("*").alias("sessions")).drop("__visit")
