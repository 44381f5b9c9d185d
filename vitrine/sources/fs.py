"""Small file-system helpers over the Hadoop FileSystem API of the session.

They work for every scheme the cluster is configured for (local, HDFS, object
stores), so the library never touches machine-local paths directly.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _path(spark, path)
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _path(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it is missing."""
    fs, jpath = _path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file in one step (marker files that commit a write)."""
    fs, jpath = _path(spark, path)
    stream = fs.create(jpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def delete(spark: SparkSession, path: str) -> None:
    """Delete a file or folder; nothing happens when it is missing."""
    fs, jpath = _path(spark, path)
    fs.delete(jpath, True)


def file_states(spark: SparkSession, paths: list[str]) -> list[str]:
    """Path, length and modification time of each file, which together tell whether it changed.

    Every folder is listed once, however many of its files are asked for.
    """
    wanted, found = set(paths), []
    for folder in sorted({path.rsplit("/", 1)[0] for path in paths}):
        fs, jpath = _path(spark, folder)
        for status in fs.listStatus(jpath):
            path = f"{folder}/{status.getPath().getName()}"
            if path in wanted:
                found.append(f"{path} {status.getLen()} {status.getModificationTime()}")
    return sorted(found)
