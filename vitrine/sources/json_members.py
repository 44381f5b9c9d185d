"""Read one large JSON object of texts by many tasks.

A file such as ``{"a": "x", "b": "y", ...}`` may be one line that no single task could hold.  Spark splits it at every
quotation mark instead of at line ends.  A mark is a text's edge unless an odd number of backslashes precedes it, so
counting edges numbers all tokens: of every four, the second is a name, the fourth a value, and the others are the
signs between them.  Counts are kept per file block and summed over the blocks, one row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.session import materialize

SPACE = r"[ \t\n\r]*"


class DamagedFile(ValueError):
    """The file is not one whole JSON object whose values are all texts."""


def _sign(piece: str, sign: str) -> Column:
    return F.col(piece).rlike(rf"\A{SPACE}{sign}{SPACE}\z")


def _decoded(raw: Column) -> Column:
    """A text as JSON means it; a wrong escape, a bare control character or broken UTF-8 raises an error."""
    escaped = F.from_json(F.concat(F.lit('["'), raw, F.lit('"]')), "array<string>", {"mode": "FAILFAST"})[0]
    broken = raw.rlike(r"[\x00-\x1F]") | ~F.is_valid_utf8(raw)
    return (F.when(broken, F.raise_error(F.lit("a text holds a control character or broken UTF-8")))
            .when(raw.contains("\\"), escaped).otherwise(raw))


def _tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(token, block, place, piece)``: the pieces between quotation marks with the number of their token."""
    pieces = spark.read.option("lineSep", '"').text(path).select(
        F.col("value").alias("piece"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        (F.length(F.regexp_extract("value", r"\\*\z", 0)) % 2 == 0).cast("long").alias("edge"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = pieces.groupBy("block").agg(F.sum("edge").alias("edges")).select(
        "block", F.coalesce(F.sum("edges").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return pieces.withColumn("within", F.coalesce(F.sum("edge").over(inside), F.lit(0))).join(blocks, "block").select(
        (F.col("before") + F.col("within")).alias("token"), "block", "place", "piece")


def read_members(spark: SparkSession, path: str) -> DataFrame:
    """``(name, value)`` of every member of the JSON object in the file; of equal names the last member counts.

    Escapes are decoded; otherwise texts stay as they are.  White space between tokens and the order of members with
    different names don't matter.  Raises ``DamagedFile`` when the file is cut off or holds anything else, and
    Spark's own error when a text has a wrong escape.
    """
    tokens = materialize(_tokens(spark, path), "json-tokens")
    kind = F.col("token") % 4
    found = tokens.agg(
        F.max(F.struct("block", "place", "token", "piece")).alias("last"),
        F.count_if((F.col("token") == 0) & ~_sign("piece", r"\{")).alias("openings"),
        F.count_if((F.col("token") > 0) & (kind == 0) & ~_sign("piece", ",")).alias("ends"),
        F.count_if((kind == 2) & ~_sign("piece", ":")).alias("colons"),
    ).select("*", _sign("last.piece", r"\}").alias("closed"), _sign("last.piece", rf"\{{{SPACE}\}}").alias("empty")).first()
    if found["last"] is None:
        raise DamagedFile(f"{path} is empty")
    token = found["last"]["token"]
    whole = token > 0 and token % 4 == 0 and found["closed"] and found["ends"] == 1 and not found["openings"] and not found["colons"]
    if not (whole or token == 0 and found["empty"]):
        raise DamagedFile(f"{path} is not a whole JSON object of texts")
    # Only a text with quotation marks of its own has several pieces.
    text = lambda k: F.array_join(F.transform(F.array_sort(F.collect_list(F.when(
        kind == k, F.struct("block", "place", "piece")))), lambda x: x["piece"]), '"')
    members = tokens.where(kind.isin(1, 3)).groupBy(F.floor(F.col("token") / 4).alias("member")).agg(
        text(1).alias("name"), text(3).alias("value"))
    return (members.select("member", _decoded(F.col("name")).alias("name"), _decoded(F.col("value")).alias("value"))
            .groupBy("name").agg(F.max_by("value", "member").alias("value")))
