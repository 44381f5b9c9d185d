"""Shards of nearly equal bytes, each covering a compact region of the documents' metadata.

The table is split like a k-d tree: a region that must become several shards is cut along its widest
dimension at the point that divides its bytes in proportion to the shards on either side.  The widths, the
byte histograms and the final placement are plain aggregations and expressions; the driver only keeps the
cut points, of which there is one fewer than shards.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from vitrine.llm.common import number_within
from vitrine.session import materialize

ROW_BYTES = 16
# How far a cut may miss its byte budget, as a share of one shard.
SLACK = 0.002
# Bits of a cut key: the coordinate, then the text, then the document, so ties still divide.
COORDINATE_BITS, TEXT_BITS, ID_BITS = 24, 24, 14
HISTOGRAM_BITS = 16


@dataclass
class Region:
    """A node of the tree: its shards, its bytes, the keys it spans per dimension and, once split, where."""
    first: int
    shards: int
    size: int
    box: list[tuple[int, int]]
    axis: int = -1
    cut: int = 0
    low: "Region | None" = None
    high: "Region | None" = None
    parted: set[int] = field(default_factory=set)  # at the root: texts that outweigh a shard and are cut

    def sql(self, value) -> str:
        """``value(leaf)``, an SQL expression, of the region that a row falls into."""
        if self.low is None:
            return value(self)
        return f"if(key{self.axis} < {self.cut}L, {self.low.sql(value)}, {self.high.sql(value)})"


def text_number(column: Column) -> Column:
    """A number that orders texts by their first six bytes; null comes first."""
    return F.conv(F.rpad(F.hex(F.substring(column.cast("binary"), 1, 6)), 12, "0"), 16, 10).cast("double")


def shard_documents(docs: DataFrame, shards: int, dimensions: list[Column], id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Place every document in one of ``shards`` shards of nearly equal bytes.

    ``dimensions`` are numeric columns; nulls count as the smallest value.  A document weighs its UTF-8 bytes
    plus 16.  Copies of one text stay together unless they outweigh a shard.  Returns the id,
    ``size``, ``text_crc32`` (0 for a null text), ``shard`` and ``slot``, the document's place in its shard
    from 0.  An empty table gives no rows; a table with fewer documents than shards leaves some shards empty.
    """
    text = F.col(text_column)
    names = [f"at{i}" for i in range(len(dimensions))]
    rows = materialize(docs.select(
        F.col(id_column).alias("doc_id"), (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.coalesce(F.crc32(text.cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        *[F.coalesce(d.cast("double"), F.lit(0.0)).alias(n) for n, d in zip(names, dimensions)]), "shard-rows")
    spans = rows.agg(F.count("*").alias("n"), F.sum("size").alias("bytes"),
                     *[f(n).alias(f"{n}{k}") for n in names for k, f in (("lo", F.min), ("hi", F.max))]).first()
    tie = F.shiftleft(F.shiftright("text_crc32", 32 - TEXT_BITS), ID_BITS) + F.shiftrightunsigned(
        F.xxhash64("doc_id"), 64 - ID_BITS)

    def key(name: str) -> Column:
        low, width = spans[f"{name}lo"] or 0.0, ((spans[f"{name}hi"] or 0.0) - (spans[f"{name}lo"] or 0.0)) or 1.0
        place = F.floor((F.col(name) - F.lit(low)) / F.lit(width) * (2 ** COORDINATE_BITS - 1)).cast("long")
        return F.shiftleft(place, TEXT_BITS + ID_BITS) + tie

    def span(name: str) -> tuple[int, int]:
        widest = 2 ** COORDINATE_BITS if spans[f"{name}lo"] != spans[f"{name}hi"] else 1
        return 0, (widest << TEXT_BITS + ID_BITS) - 1

    keyed = materialize(rows.select("doc_id", "size", "text_crc32", *[
        key(n).alias(f"key{i}") for i, n in enumerate(names)]), "shard-keys")
    root = Region(0, shards, spans["bytes"] or 0, [span(n) for n in names])
    level = [root]
    while level := [r for r in level if r.shards > 1 and r.size]:
        split_level(keyed, root, level, SLACK * root.size / shards)
        level = [side for r in level for side in (r.low, r.high)]
    placed = materialize(keyed.select("doc_id", "size", "text_crc32",
                                      F.expr(root.sql(lambda leaf: str(leaf.first))).alias("shard")), "shard-placed")
    return number_within(placed, "shard", "doc_id", -(-spans["n"] // shards), "slot")


def split_level(keyed: DataFrame, root: Region, level: list[Region], slack: float) -> None:
    """Cut every region of one tree level along its widest dimension."""
    searches = []
    for r in level:
        r.axis = max(range(len(r.box)), key=lambda i: r.box[i][1] - r.box[i][0])
        searches.append(Search(r, *r.box[r.axis], *r.box[r.axis], r.size * (r.shards // 2) // r.shards))
    left = searches
    while left:
        ends = budget_ends(keyed, root, left)
        left = [s for s in left if not s.narrow(ends[s.region.first], slack, root)]
    for s in searches:
        s.split()


@dataclass
class Search:
    """Where a region's weighted cut lies: between the keys ``low`` and ``high``."""
    region: Region
    low: int
    high: int
    before: int  # the nearest keys known outside ``low`` and ``high``
    after: int
    budget: int  # bytes still to be found from ``low`` on
    below: int = 0  # bytes found before ``low``
    takes_last: bool = False

    @property
    def skip(self) -> int:
        """Low bits of a key that one histogram does not tell apart; a bucket holds whole texts while there are several."""
        several = self.low >> ID_BITS != self.high >> ID_BITS
        return max(ID_BITS if several else 0, (self.high - self.low).bit_length() - HISTOGRAM_BITS)

    def narrow(self, end, slack: float, root: Region) -> bool:
        """Go on inside the bucket where the budget ends; true once that cannot or need not be divided further."""
        self.low, self.high = end["low"], end["high"]
        self.before = self.before if end["before"] is None else end["before"]
        self.after = self.after if end["after"] is None else end["after"]
        self.below += end["upto"] - end["bytes"]
        self.budget -= end["upto"] - end["bytes"]
        if end["bytes"] > slack and end["n"] > 1 and self.low < self.high:
            text = (self.low >> ID_BITS) % 2 ** TEXT_BITS
            if self.low >> ID_BITS != self.high >> ID_BITS or text in root.parted:
                return False
            if end["bytes"] * root.shards > root.size:
                root.parted.add(text)
                return False
        self.takes_last = end["bytes"] - self.budget < self.budget
        self.below += end["bytes"] if self.takes_last else 0
        return True

    def split(self) -> None:
        """Cut the region on the nearer side of the last bucket."""
        r, half = self.region, self.region.shards // 2
        r.cut = self.high + 1 if self.takes_last else self.low
        start, stop = r.box[r.axis]
        low_box, high_box = list(r.box), list(r.box)
        low_box[r.axis] = start, self.high if self.takes_last else self.before
        high_box[r.axis] = self.after if self.takes_last else self.low, stop
        r.low = Region(r.first, half, self.below, low_box)
        r.high = Region(r.first + half, r.shards - half, r.size - self.below, high_box)


def budget_ends(keyed: DataFrame, root: Region, searches: list[Search]) -> dict[int, Row]:
    """For every search, the histogram bucket in which its budget ends; one row each reaches the driver."""
    by_region = {s.region.first: s for s in searches}

    def place(leaf: Region) -> str:
        if leaf.first not in by_region:
            return "null"
        s, at = by_region[leaf.first], f"key{leaf.axis}"
        return (f"if({at} between {s.low} and {s.high}, named_struct('grp', {leaf.first}, 'digit', "
                f"shiftright({at}, {s.skip}), 'key', {at}), null)")

    budget = F.create_map(*[F.lit(x) for s in searches for x in (s.region.first, s.budget)])
    in_order = Window.partitionBy("grp").orderBy("digit")
    sums = (keyed.select(F.expr(root.sql(place)).alias("at"), "size")
            .groupBy("at.grp", "at.digit").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"),
                                               F.min("at.key").alias("low"), F.max("at.key").alias("high")))
    # A region has at most 65,537 buckets, however many rows it holds.
    ends = (sums.withColumns({"upto": F.sum("bytes").over(in_order), "before": F.lag("high").over(in_order),
                              "after": F.lead("low").over(in_order)})
            .where(F.col("upto") > budget[F.col("grp")])
            .groupBy("grp").agg(F.min_by(F.struct("bytes", "n", "low", "high", "upto", "before", "after"), "digit").alias("end")))
    return {r["grp"]: r["end"] for r in ends.collect()}
