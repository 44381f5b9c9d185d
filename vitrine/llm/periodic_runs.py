"""Find stretches of words that repeat with a period, such as looping generations, and collapse them.

A stretch of period q that is at least ``max(shortest, 2 q)`` words long agrees with itself, shifted by q, over a
guaranteed number of words.  For every range of periods that number fixes a length of k-grams so that each stretch
holds one that starts at a regular anchor and occurs again q words later.  Pairs of occurrences in one document are
the seeds.  A seed is extended both ways along its diagonal unless the table of the furthest word covered at its lag
shows that the diagonal is known.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEEDS_AT_ONCE = 1 << 20
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
RUNS_ARROW = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class RepeatedGrams:
    """Names of the k-grams of one text for k = 1, 2, 4, ...: equal k-grams share a name of 0 or more.

    A k-gram that occurs once gets a negative name of its own.  The list ends with the last k that has a repeat.
    """

    def __init__(self, words: list):
        number = dict.fromkeys(words)
        for i, w in enumerate(number):
            number[w] = i
        self.n = len(words)
        self.levels: list[np.ndarray] = []
        at, keys = np.arange(self.n), np.fromiter(map(number.__getitem__, words), np.int64, self.n)
        while self._name(at, keys):
            names, k = self.levels[-1], 1 << (len(self.levels) - 1)
            first, second = names[:-k], names[k:]
            at = np.flatnonzero((first >= 0) & (second >= 0))
            keys = first[at] * (self.n + 1) + second[at]

    def _name(self, at: np.ndarray, keys: np.ndarray) -> bool:
        _, names, counts = np.unique(keys, return_inverse=True, return_counts=True)
        again = counts[names] > 1
        if again.any():
            level = -1 - np.arange(self.n - (1 << len(self.levels)) + 1)
            level[at[again]] = names[again]
            self.levels.append(level)
        return bool(again.any())

    def extend(self, i: int, j: int) -> tuple[int, int]:
        """The largest ``(a, b)`` around ``i`` so that words a to b - 1 equal those ``j - i`` places later."""
        a = b = i
        lag = j - i
        for level in reversed(range(len(self.levels))):
            k, names = 1 << level, self.levels[level]
            if b + lag + k <= self.n and names[b] == names[b + lag]:
                b += k
            if a >= k and names[a - k] == names[a - k + lag]:
                a -= k
        return a, b


def seeds(grams: RepeatedGrams, level: int, step: int, low: int, high: int, known: np.ndarray) -> Iterator[tuple[int, int]]:
    """``(place, lag)`` of k-grams at every ``step``-th place that occur again ``low`` to ``high - 1`` words later.

    ``known`` holds for every place how far a stretch of period k or less reaches; anchors whose partners all lie
    inside one are left out, since they could only find that stretch again.
    """
    names, far = grams.levels[level], grams.n + high + 1
    at = np.flatnonzero(names >= 0)
    places = np.sort(names[at] * far + at)
    anchors = at[at % step == 0]
    anchors = anchors[known[anchors] < anchors + high + (1 << level)]
    first = np.searchsorted(places, names[anchors] * far + anchors + low)
    count = np.searchsorted(places, names[anchors] * far + anchors + high) - first
    anchors, first, count = anchors[count > 0], first[count > 0], count[count > 0]
    part = np.cumsum(count) // SEEDS_AT_ONCE
    for some in np.split(np.arange(len(count)), np.flatnonzero(np.diff(part)) + 1):
        c = count[some]
        within = np.arange(c.sum()) - np.repeat(np.cumsum(c) - c, c)
        i = np.repeat(anchors[some], c)
        yield from zip(i.tolist(), (places[np.repeat(first[some], c) + within] % far - i).tolist())


def periodic_runs(words: list, shortest: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every stretch that no neighbouring word extends, ordered by start and period."""
    grams, found = RepeatedGrams(words), {}
    low, high, overlap = 1, max(2, shortest), max(1, -(-shortest // 2))
    while 2 * low <= grams.n:
        level = max(1, (2 * overlap + 2) // 3).bit_length() - 1
        if level >= len(grams.levels):
            break
        known = np.zeros(grams.n, np.int64)
        for (start, end), period in found.items():
            if period <= 1 << level:
                known[start] = max(known[start], end)
        covered: dict[int, int] = {}
        for i, lag in seeds(grams, level, overlap - (1 << level) + 1, low, high, np.maximum.accumulate(known)):
            if i >= covered.get(lag, 0):
                a, b = grams.extend(i, i + lag)
                covered[lag] = b
                if b - a + lag >= max(shortest, 2 * lag):
                    found[a, b + lag] = min(lag, found.get((a, b + lag), lag))
        low, high, overlap = high, 2 * high, high
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapse_periodic_runs(docs: DataFrame, shortest: int = 12, id_column: str = "doc_id",
                           text_column: str = "text") -> DataFrame:
    """Every document with its periodic stretches and the text that is left when each keeps one period.

    Returns the id, ``n_words``, ``runs`` (all maximal stretches of at least ``max(shortest, 2 * period)`` words with
    their smallest period, ordered by start and period; word numbers start at 0) and ``collapsed``, the other words
    joined by single spaces.  A null, empty or blank text has no words, no runs and an empty ``collapsed``.  Rows that
    share an id or are repeated are treated one by one; other columns of ``docs`` are not read.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, left = [], [], []
            for text in batch.column(1):
                words = (text.as_py() or b"").split()
                runs = periodic_runs(words, shortest) if len(words) >= max(2, shortest) else []
                sizes.append(len(words))
                found.append(runs)
                if runs:
                    change = np.zeros(len(words) + 1, np.int64)
                    start, length, period = np.array(runs).T
                    np.add.at(change, start + period, 1)
                    np.add.at(change, start + length, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
                left.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, RUNS_ARROW), pa.array(left, pa.binary())],
                names=["id", "n_words", "runs", "collapsed"])

    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary"))
            .mapInArrow(collapse, f"id {kind}, n_words long, runs {RUNS}, collapsed binary")
            .select(F.col("id").alias(id_column), "n_words", "runs", F.col("collapsed").cast("string").alias("collapsed")))
