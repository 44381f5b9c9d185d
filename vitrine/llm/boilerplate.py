"""Drop lines that many pages of one site share: menus, footers, licence notes.

A line's frequency is the share of its site's different pages that contain it; copies count once.  Only hashes of
lines are grouped; the texts stay where they are and are filtered against their site's short list of frequent lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import WHITE_SPACE_CHARS
from vitrine.session import materialize

# A line on fewer different pages than this is never boilerplate, however small its site.
MIN_PAGES = 2

BLOCK_TAGS = "address|article|aside|body|br|div|dd|dl|dt|footer|form|h[1-6]|head|header|hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul"

# Common character references; the ampersand comes last, so that what it reveals is not decoded again.
REFERENCES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&apos;": "'", "&amp;": "&"}


def host_of(url: Column) -> Column:
    """The lower-case host of an address without port; null when there is none."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.when(host != "", F.lower(host))


def visible_text(html: Column) -> Column:
    """The page's text, one line per block element; scripts, styles and comments are left out.

    The character references in ``REFERENCES`` are decoded.
    """
    bare = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", "")
    text = F.regexp_replace(F.regexp_replace(bare, rf"(?i)</?(?:{BLOCK_TAGS})\b[^>]*>", "\n"), r"<[^>]*>", "")
    decoded = text
    for reference, character in REFERENCES.items():
        decoded = F.replace(decoded, F.lit(reference), F.lit(character))
    return F.when(text.contains("&"), decoded).otherwise(text)


def line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line, F.lit(WHITE_SPACE_CHARS)))


def is_blank(line: Column) -> Column:
    return F.trim(line, F.lit(WHITE_SPACE_CHARS)) == ""


def frequent_lines(pages: DataFrame, site: str, text: str, max_ratio: float, min_pages: int = MIN_PAGES,
                   spread: float = 0.0) -> DataFrame:
    """``(__site, __frequent)``: per site the hashes of lines on more than ``max_ratio`` of its different pages.

    A line on that share of the pages by chance varies in number by about the square root of the expected number; it
    has to exceed that number by ``spread`` times as much.
    The list is bounded by the site's average number of lines per page divided by ``max_ratio``.
    """
    lines = F.array_distinct(F.transform(F.filter(F.split(text, "\n"), lambda x: ~is_blank(x)), line_hash))
    different = (pages.select(F.col(site).alias("__site"), F.xxhash64(text).alias("page"), lines.alias("lines"))
                 .dropDuplicates(["__site", "page"]))
    totals = (pages.select(F.col(site).alias("t_site"), F.xxhash64(text).alias("page")).distinct()
              .groupBy("t_site").agg(F.count("*").alias("pages")))
    counts = (different.select("__site", F.explode("lines").alias("line"))
              .groupBy("__site", "line").agg(F.count("*").alias("with_line")).where(F.col("with_line") >= min_pages))
    return (counts.join(totals, F.col("__site").eqNullSafe(F.col("t_site")))
            .where(F.col("with_line") > max_ratio * F.col("pages") + spread * F.sqrt(max_ratio * F.col("pages")))
            .groupBy("__site").agg(F.collect_list("line").alias("__frequent")))


def drop_boilerplate(pages: DataFrame, site: str, text: str, max_ratio: float,
                     min_pages: int = MIN_PAGES, counted: DataFrame | None = None, spread: float = 0.0) -> DataFrame:
    """The same rows with frequent lines taken out of ``text``, and ``n_removed``, their number (an input column of that name is replaced).

    Lines are compared without white space at their ends and blank lines always stay.  Pages without a site form
    one site.  Frequencies are those in ``counted``, by default in ``pages`` itself.  A null text stays null; a text may
    end up empty, but no row is dropped.
    """
    # Stored first, so that the join knows how short the list is and the texts need not move.
    found = materialize(frequent_lines(pages if counted is None else counted, site, text, max_ratio, min_pages, spread),
                        "frequent-lines")
    lines = F.split("text", "\n")
    keep = F.filter(lines, lambda x: is_blank(x) | ~F.array_contains(F.col("__frequent"), line_hash(x)))
    listed = F.col("__frequent").isNotNull() & F.col("text").isNotNull()
    rows = pages.select(F.struct("*").alias("page"), F.col(site).alias("site"), F.col(text).alias("text"))
    cleaned = (rows.join(found, F.col("site").eqNullSafe(F.col("__site")), "left")
               .withColumn("kept", F.when(listed, keep))
               .withColumn("n_removed", F.when(listed, F.size(lines) - F.size("kept")).otherwise(0))
               .withColumn("text", F.when(F.col("n_removed") > 0, F.array_join("kept", "\n")).otherwise(F.col("text"))))
    columns = [F.col("text").alias(c) if c == text else F.col("page")[c].alias(c) for c in pages.columns if c != "n_removed"]
    return cleaned.select(*columns, "n_removed")
