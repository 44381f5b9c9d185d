"""Find credentials in texts: fixed patterns, and values after a credential's name that are hard to guess.

How hard a value is to guess is the cost of its cheapest division into common words, dates, repeats, keyboard walks and
characters tried one by one.  Which words are common is counted over all texts.  Costs are decimal logarithms of the
number of guesses.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import materialize

# Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "guess"]
PATTERNS = {
    "assign": re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}"),
}
SHORTEST_VALUE, SHORTEST_ACCESS = 6, 20
# A credential's name, a sign that a value follows, and the value up to white space, a quote or a bracket.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code|key)?|pwd|secret|token|credentials?|(?:api|access|private|account)[ _-]?key|auth(?:orization)?)"""
    r"""["']?\x20*(?:=>|:=|[:=])\x20*(?:(?:bearer|basic)\x20+)?["']?([!#-&*-;=?-~]+)""", re.I | re.A)
# A text without any of these in lower case matches neither the first pattern nor the context.
NAMES = ("pass", "pwd", "secret", "token", "credential", "key", "auth")

# Guesses, as a decimal logarithm, from which a value counts as a credential.
LEAST_COST = 10.0
# Words with at least this share of all words are common, so there are at most 100,000 of them.
COMMON_SHARE = 1e-5
SHORTEST_WORD, LONGEST_WORD = 3, 24

DATE = re.compile(r"(?:19|20)\d\d([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)?\d\d")
YEAR = re.compile(r"(?:19|20)\d\d")
REPEAT = re.compile(r"(.{1,8}?)\1+")
DATE_COST, YEAR_COST, CAPITALS_COST = math.log10(366 * 200), math.log10(200), math.log10(4)
KEYBOARD = ["1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./"]
PLACES = {key: (row, column) for row, keys in enumerate(KEYBOARD) for column, key in enumerate(keys)}
STEPS = {(0, 1), (0, -1), (1, 0), (-1, 0), (1, -1), (-1, 1)}
SHORTEST_WALK = 3


def character_cost(c: str) -> float:
    return math.log10(10 if c.isdigit() else 26 if c.isalpha() else 33)


def walk_end(value: str, start: int) -> tuple[int, int]:
    """Where a walk over neighbouring keys ends, and how often it changes direction."""
    at, turns, last = start, 0, None
    while at + 1 < len(value) and value[at] in PLACES and value[at + 1] in PLACES:
        step = tuple(b - a for a, b in zip(PLACES[value[at]], PLACES[value[at + 1]]))
        if step not in STEPS:
            break
        turns += step != last
        at, last = at + 1, step
    return at + 1, turns


def guess_cost(value: str, words: dict[str, float]) -> float:
    """The least cost of dividing ``value`` into guessable parts; ``words`` holds the cost of common words.

    Repeats and walks count from where they begin to where they end, dates and words from every place.
    """
    small, n = value.lower(), len(value)
    best = [0.0] + [math.inf] * n
    repeats = walks = 0

    def reach(end: int, cost: float) -> None:
        best[end] = min(best[end], cost)

    for i in range(n):
        reach(i + 1, best[i] + character_cost(value[i]))
        for end in range(i + SHORTEST_WORD, min(n, i + LONGEST_WORD) + 1):
            cost = words.get(small[i:end])
            if cost is not None:
                reach(end, best[i] + cost + (CAPITALS_COST if value[i:end] != small[i:end] else 0))
        for pattern, cost in ((DATE, DATE_COST), (YEAR, YEAR_COST)):
            if value[i].isdigit() and (m := pattern.match(value, i)):
                reach(m.end(), best[i] + cost)
        if i >= repeats and (m := REPEAT.match(value, i)):
            repeats, unit = m.end(), m[1]
            reach(m.end(), best[i] + sum(map(character_cost, unit)) + math.log10((m.end() - i) // len(unit)))
        if i >= walks:
            end, turns = walk_end(small, i)
            if end - i >= SHORTEST_WALK:
                walks = end
                reach(end, best[i] + math.log10(len(PLACES) * (end - i)) + turns * math.log10(len(STEPS)))
    return best[n]


def common_words(docs: DataFrame, text_column: str = "text") -> dict[str, float]:
    """The cost of every common word: the logarithm of how many words are written for each time it is.

    Credential values are left out, so that a value in many copies doesn't become a common word.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[str] = Counter()
            for text in batch.column(0).to_pylist():
                if text:
                    small = text.lower()
                    seen.update((CONTEXT.sub(" ", small) if any(map(small.__contains__, NAMES)) else small).split())
            words: Counter[str] = Counter({"": seen.total()})
            for word, n in seen.items():
                word = word.strip(".,;:!?\"'()[]")
                if word.isalpha() and SHORTEST_WORD <= len(word) <= LONGEST_WORD:
                    words[word] += n
            yield pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())],
                                             names=["word", "n"])

    counts = materialize(docs.select(text_column).mapInArrow(counted, "word string, n long")
                         .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total = F.max(F.when(F.col("word") == "", F.col("n")))
    with_total = counts.crossJoin(F.broadcast(counts.agg(total.alias("total"))))  # one row
    common = with_total.where((F.col("word") != "") & (F.col("n") >= COMMON_SHARE * F.col("total")))
    return {r["word"]: r["cost"] for r in common.select("word", F.log10(F.col("total") / F.col("n")).alias("cost")).collect()}


def find_spans(text: str, words: dict[str, float]) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every credential, in code points, by start and kind."""
    small, found = text.lower(), []
    named = any(map(small.__contains__, NAMES))
    if named:
        found += [("assign", *m.span()) for m in PATTERNS["assign"].finditer(text) if len(m[1]) >= SHORTEST_VALUE]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in PATTERNS["access"].finditer(text) if len(m[0]) >= SHORTEST_ACCESS]
    found += [("hex", *m.span()) for m in PATTERNS["hex"].finditer(text)]
    if named:
        fixed = sorted((start, end) for _, start, end in found)
        at, reach = 0, 0
        for m in CONTEXT.finditer(text):
            value = m[1].rstrip(",.;")
            start, end = m.start(1), m.start(1) + len(value)
            while at < len(fixed) and fixed[at][0] <= start:
                reach, at = max(reach, fixed[at][1]), at + 1
            if reach < end and guess_cost(value, words) >= LEAST_COST:
                found.append(("guess", start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The credentials in every text: the id and ``spans``, an array of kind, start and end (exclusive).

    Positions count code points.  Kinds are ``assign`` (a value of at least 6 characters assigned to a credential's
    name; the span starts with the name), ``access`` (an access key id), ``hex`` (24 or more hexadecimal digits) and
    ``guess`` (a value after a credential's name, not inside one of the others, that takes 10^10 guesses or more).
    Null and empty texts have no spans.  Every input row gives one row, repeated ones too; other columns are not read.
    """
    words = docs.sparkSession.sparkContext.broadcast(common_words(docs, text_column))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [find_spans(t.as_py() or "", words.value) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["id", "spans"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column)).mapInArrow(
        scanned, f"id {id_type}, spans array<struct<kind: string, start: bigint, end: bigint>>").withColumnRenamed("id", id_column)
