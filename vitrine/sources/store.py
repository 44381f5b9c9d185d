"""Versioned tables with atomic publication.

A table lives in ``<root>/<name>/``.  Every write goes to a new version folder
and becomes visible only when a marker that names the version and the folder is
created in ``_committed`` after Spark finished the write.  Writing a version again
uses another folder, so a failed rewrite leaves the committed one as it was.  Readers always resolve the newest
committed version, so they never see a half-written table, and a failed or
interrupted write leaves the previous contents in place.  Old versions are
kept until they are discarded.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources import fs

# Parts of a marker's name: version, number of the commit, folder.
SEPARATOR = "~"


# Version folders that this session wrote -> their markers.  Only these are ever deleted.
_written: dict[str, str] = {}


class TableStore:
    """Publish and read versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """Committed versions of a table, oldest first."""
        return sorted({marker.split(SEPARATOR)[0] for marker in self._markers(name)})

    def _markers(self, name: str) -> list[str]:
        return sorted(fs.list_names(self.spark, f"{self._table(name)}/_committed"))

    def current_version(self, name: str) -> str | None:
        versions = self.versions(name)
        return versions[-1] if versions else None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def path_of(self, name: str, version: str) -> str:
        """The folder of a version's last commit, or the one it would have without any."""
        commits = [m for m in self._markers(name) if m.split(SEPARATOR)[0] == version]
        return f"{self._table(name)}/{commits[-1].split(SEPARATOR)[2] if commits else f'v={version}'}"

    def read(self, name: str, version: str | None = None) -> DataFrame:
        version = version or self.current_version(name)
        if version is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(self.path_of(name, version))

    def read_versions(self, name: str, before: str | None = None) -> DataFrame | None:
        """All committed versions of an append-only table (optionally only those older than ``before``)."""
        versions = [v for v in self.versions(name) if before is None or v < before]
        if not versions:
            return None
        return self.spark.read.parquet(*[self.path_of(name, v) for v in versions])

    def next_version(self, name: str) -> str:
        versions = [v for v in self.versions(name) if v.isdigit()]
        return f"{(int(versions[-1]) + 1 if versions else 1):012d}"

    def publish(self, name: str, df: DataFrame, version: str | None = None,
                keep_definition: bool = True) -> str:
        """Replace the table's contents with ``df`` (truncate and append).

        With ``keep_definition`` the columns are cast to the names and types of
        the current version, so the table definition survives a reload.  A
        given ``version`` makes the write idempotent: rerunning it replaces that
        version once the new attempt is complete.
        """
        if keep_definition and self.exists(name):
            df = conform_to(df, self.read(name).schema)
        version = version or self.next_version(name)
        commits = sum(m.split(SEPARATOR)[0] == version for m in self._markers(name))
        folder = f"v={version}-{uuid.uuid4().hex[:12]}"
        marker = f"{self._table(name)}/_committed/{SEPARATOR.join([version, f'{commits:06d}', folder])}"
        df.write.mode("errorifexists").parquet(f"{self._table(name)}/{folder}")
        fs.touch(self.spark, marker)
        _written[f"{self._table(name)}/{folder}"] = marker
        return version

    def discard(self, name: str, folder: str) -> bool:
        """Delete the files of an old version, if this session wrote them and it is not the current one."""
        if folder not in _written or folder == self.path_of(name, self.current_version(name)):
            return False
        fs.delete(self.spark, _written.pop(folder))
        fs.delete(self.spark, folder)
        return True


def conform_to(df: DataFrame, schema) -> DataFrame:
    """Select and cast ``df`` to an existing table definition, by column name."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the table definition: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
