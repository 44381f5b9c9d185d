"""Quality rules whose cut-offs adapt to each language and source.

Simple counts per text are turned into rates.  Mergeable quantile sketches of the rates per language and source
say what is usual there; a document fails when a rate lies far outside that range.  Two base rules hold
everywhere: too few words, or too much of the text in repeated passages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import NOT_WHITE_SPACE, WHITE_SPACE_CHARS, bound, words
from vitrine.session import materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"

# With this many documents a group's own quantiles weigh as much as those of its language, and a language's as much as
# those of the whole table; with more documents they weigh more.
EVEN_GROUP = 200
SKETCH_SIZE = 400
# Rate -> the quantile up to which it is usual, and how many times its distance from the median a rate may lie beyond.
# The first two are high throughout bad texts, which may make up a quarter of a group; repeats are rare in most texts,
# so what is usual shows in the tail only.
USUAL = {"symbol_rate": (0.75, 8.0), "word_length": (0.75, 8.0), "repeat_rate": (0.99, 2.0), "dup_line_rate": (0.99, 2.0)}
# Where a rate is the same in nearly all texts of a group, it may still differ by this much.
LEAST_ROOM = 0.05


def repeated_words(tokens: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a window of ``window`` words that is found at least twice in the text."""
    def covered(hashes: Column) -> Column:
        def repeats(ordered: Column) -> Column:
            same = lambda x, i: F.coalesce(F.get(ordered, i)["h"] == x["h"], F.lit(False))
            twice = F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))
            places = F.sort_array(F.transform(twice, lambda x: x["at"]))
            start = F.struct(F.lit(-window).alias("at"), F.lit(0).alias("n"))
            return F.aggregate(places, start, lambda acc, at: F.struct(
                at.alias("at"), (acc["n"] + F.least(F.lit(window), at - acc["at"])).alias("n")), lambda acc: acc["n"])

        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(bound(placed, repeats))

    def hashed(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(w) - (window - 1)), lambda i: F.xxhash64(F.slice(w, i, window)))

    return bound(tokens, lambda w: F.when(F.size(w) < window, 0).otherwise(bound(hashed(w), covered)))


def text_counts(text: Column) -> dict[str, Column]:
    """The counts behind the rules; all are 0 for a null or empty text."""
    text = F.coalesce(text, F.lit(""))
    tokens = words(text)
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(WHITE_SPACE_CHARS)) != "")
    spaces = F.length(F.regexp_replace(text, NOT_WHITE_SPACE + "+", ""))
    return {
        "n_words": F.size(tokens),
        "word_chars": F.length(text) - spaces,
        "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")),
        "n_lines": F.size(lines),
        "n_dup_lines": bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": repeated_words(tokens),
    }


def usual_ranges(rates: DataFrame) -> DataFrame:
    """``(lang, source)`` with the lowest and highest usual value of every rate."""
    sketches = materialize(rates.groupBy("lang", "source").agg(F.count("*").alias("n"), *[
        F.kll_sketch_agg_double(r, SKETCH_SIZE).alias(r) for r in USUAL]), "quality-sketches")
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(r, SKETCH_SIZE).alias(r) for r in USUAL]]
    by_lang = sketches.groupBy("lang").agg(*merged)
    overall = sketches.agg(*merged)
    joined = (sketches.alias("s").join(by_lang.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")))
              .crossJoin(F.broadcast(overall).alias("a")))  # the table's one summary row

    def blended(rate: str, q: float) -> Column:
        value = F.kll_sketch_get_quantile_double(f"a.{rate}", F.lit(q))
        for level in "ls":
            weight = F.col(f"{level}.n") / (F.col(f"{level}.n") + EVEN_GROUP)
            value += weight * (F.kll_sketch_get_quantile_double(f"{level}.{rate}", F.lit(q)) - value)
        return value

    bounds = []
    for r, (tail, reach) in USUAL.items():
        middle = blended(r, 0.5)
        for name, sign, value in (("low", -1, blended(r, 1 - tail)), ("high", 1, blended(r, tail))):
            bounds.append((value + reach * (value - middle) + sign * LEAST_ROOM).alias(f"{r}_{name}"))
    return joined.select(F.col("s.lang").alias("g_lang"), F.col("s.source").alias("g_source"), *bounds)


def judge(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts and verdict of every document, one row per input row.

    Returns the id, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` and ``kept``.  Null languages and sources are groups of their own.  A null or empty text has
    no words and fails.  An empty table gives no rows.
    """
    counts = text_counts(F.col(text_column))
    measured = materialize(docs.select(
        F.col(id_column).alias("doc_id"), "lang", "source",
        *[c.cast("long").alias(n) for n, c in counts.items()]), "quality-counts")
    per_word = F.greatest("n_words", F.lit(1))
    rates = measured.withColumns({
        "symbol_rate": F.col("n_symbols") / per_word, "word_length": F.col("word_chars") / per_word,
        "repeat_rate": F.col("n_repeat_words") / per_word,
        "dup_line_rate": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))})
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    usual = F.lit(True)
    for r in USUAL:
        usual &= F.col(r).between(F.col(f"{r}_low"), F.col(f"{r}_high"))
    return rates.join(usual_ranges(rates), F.col("lang").eqNullSafe(F.col("g_lang"))
                      & F.col("source").eqNullSafe(F.col("g_source"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (~base & usual).alias("kept"))
