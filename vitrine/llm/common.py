"""Column builders and numbering shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]"
NOT_WHITE_SPACE = r"[^\x20\x09-\x0D]"
WHITE_SPACE_CHARS = " \t\n\x0b\f\r"

# Rows numbered by one task at a time; more rows only make more buckets.
ROWS_PER_BUCKET = 4096


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, although a lambda inside uses it per element."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The text's runs of characters other than ASCII white space; none for a null text."""
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WHITE_SPACE + "+"))


def number_within(df: DataFrame, group: str, order: str, rows: int, name: str) -> DataFrame:
    """Number the rows of each ``group`` 0, 1, 2, ... without bringing a group into one task.

    Rows are dealt into hash buckets of ``order`` (about ``ROWS_PER_BUCKET`` rows each, given the
    table's ``rows``) and numbered inside each bucket; the bucket counts, summed in bucket order,
    give each bucket its first number.  ``df`` must be a stored table, since it is read twice.
    """
    buckets = max(1, -(-rows // ROWS_PER_BUCKET))
    dealt = df.withColumn("__bucket", F.pmod(F.xxhash64(F.col(order)), F.lit(buckets)).cast("int"))
    before = Window.partitionBy("__group").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = (dealt.groupBy(F.col(group).alias("__group"), "__bucket").agg(F.count("*").alias("__n"))
             .select("__group", F.col("__bucket").alias("__b"),
                     F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__first")))
    local = dealt.withColumn("__local", F.row_number().over(
        Window.partitionBy(group, "__bucket").orderBy(order)) - 1)
    return (local.join(first, F.col(group).eqNullSafe(F.col("__group")) & (F.col("__bucket") == F.col("__b")))
            .withColumn(name, (F.col("__first") + F.col("__local")).cast("long"))
            .drop("__bucket", "__b", "__group", "__n", "__first", "__local"))
