"""Idempotent upsert sink for streaming aggregates and per-key results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources import fs
from vitrine.sources.store import TableStore


def _same_keys(left: DataFrame, right: DataFrame, keys: list[str], prefix: str):
    cond = None
    for k in keys:
        eq = left[k].eqNullSafe(right[f"{prefix}{k}"])
        cond = eq if cond is None else cond & eq
    return cond


class KeyedVersions:
    """A table kept as one version per batch holding only the keys that batch touched.

    Each version stores the complete current rows of its keys; a key's rows
    are those of the newest version that holds the key (null keys match
    null keys).  A batch therefore writes only what it changed, and reading
    the keys it touches scans the versions without shuffling them.
    """

    def __init__(self, spark: SparkSession, root: str, table: str, keys: list[str]):
        self.store = TableStore(spark, root)
        self.table = table
        self.keys = keys

    def current(self, before: str | None = None, only: DataFrame | None = None) -> DataFrame | None:
        rows = self.store.read_versions(self.table, before=before)
        if rows is None:
            return None
        if only is not None:
            wanted = only.select(*[F.col(k).alias(f"__o_{k}") for k in self.keys])
            rows = rows.join(wanted, _same_keys(rows, wanted, self.keys, "__o_"), "left_semi")
        newest = rows.groupBy(*[F.col(k).alias(f"__n_{k}") for k in self.keys]).agg(
            F.max("__version").alias("__newest"))
        cond = _same_keys(rows, newest, self.keys, "__n_") & (rows["__version"] == newest["__newest"])
        return rows.join(newest, cond, "left_semi").drop("__version")

    def write(self, rows: DataFrame, version: str) -> None:
        self.store.publish(self.table, rows.withColumn("__version", F.lit(version)), version=version,
                           keep_definition=False)


class UpsertSink:
    """``foreachBatch`` target: rows of a batch replace the stored rows with the same keys.

    The batch id is the version written, so a batch replayed after a failure
    rewrites the same version; only the batch's keys are written.
    """

    def __init__(self, spark: SparkSession, root: str, table: str, keys: list[str]):
        self.log = KeyedVersions(spark, root, table, keys)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.log.write(batch, f"{batch_id:012d}")

    def read(self) -> DataFrame:
        return self.log.current()


def stream_source(spark: SparkSession, base_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """A staging table read as a stream of its Parquet files, oldest file first.

    The table is ``<base_dir>/<table>.parquet``: either a folder that loads
    keep adding files to, or a single file.  A batch takes every file that has
    arrived since the one before, up to ``max_files`` if given: each batch looks
    at the stored state, so a backlog costs what its rows cost, however many
    files it came in.
    """
    path = f"{base_dir.rstrip('/')}/{table}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(base_dir)



class BatchLog:
    """A table to which every batch adds rows; with a key, later rows replace those with the same key.

    A batch's rows are stored under its number, so repeating it replaces them.  Every ``fold_every`` batches all rows
    so far are written together, and readers start from there instead of opening every batch since the beginning.
    """

    def __init__(self, spark: SparkSession, root: str, table: str, key: str | None = None, fold_every: int = 50):
        self.store, self.table, self.key, self.fold_every = TableStore(spark, root), table, key, fold_every
        self.folded = f"{table}_ate"

    def read(self, before: str | None = None) -> DataFrame | None:
        """The rows of all batches, or of those before one; None when there are none."""
        earlier = lambda name: [v for v in self.store.versions(name) if before is None or v < before]
        base = earlier(self.folded)[-1:]
        parts = [self.store.read(self.folded, v) for v in base]
        newer = [self.store.path_of(self.table, v) for v in earlier(self.table) if not base or v > base[0]]
        if newer:
            parts.append(self.store.spark.read.parquet(*newer))
        if not parts:
            return None
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        if self.key is None:
            return rows
        others = [c for c in rows.columns if c != self.key]
        return rows.groupBy(self.key).agg(F.max_by(F.struct(*others), "batch").alias("newest")).select(self.key, "newest.*")

    def append(self, rows: DataFrame, version: str) -> None:
        self.store.publish(self.table, rows.withColumn("batch", F.lit(version)), version=version, keep_definition=False)
        if (int(version) + 1) % self.fold_every == 0:
            self.store.publish(self.folded, self.read(), version=version, keep_definition=False)
