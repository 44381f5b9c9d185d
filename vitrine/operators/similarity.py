"""Exact similarity search between distinct strings.

``ratio_candidates`` finds every pair of strings whose Ratcliff-Obershelp
ratio ``2M/T`` can reach a cutoff, with an equi-join instead of comparing all
pairs.  For the default cutoff 0.88 a qualifying pair has

* lengths within 11/14 of each other (``M`` is at most the shorter length),
* an insert/delete distance of at most ``floor(0.12 T)``, because the matched
  blocks form a common subsequence of length ``M``.

Following Pass-Join (Li, Deng, Wang and Feng, PVLDB 2011), the shorter string
of a pair is cut into more segments than there can be edits, so some survive
intact in the longer string, shifted by a few positions.  Names of up to
``LONGEST_PAIRED`` characters are cut into ``tau + 2`` segments, of which two
survive, and the join key holds both: half a name instead of a few letters, so
a name meets few others however large the vocabulary is.  Every name emits its
own pairs of segments, and probes the places where those of a shorter partner
could sit; ``placements`` lists the places.  Longer names, whose pairs of
segments have very many places, are joined on one of ``tau + 1`` segments.  No
qualifying pair is lost, and the exact ratio is computed only for the candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher
from fractions import Fraction
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import materialize, share_package_with_workers

# Names are found by two of their segments up to this length and number of edits; both bound the number of places.
LONGEST_PAIRED, MOST_EDITS_PAIRED = 24, 6


def _best_per_name(batches: Iterator[pd.DataFrame], cutoff: float) -> Iterator[pd.DataFrame]:
    """The best ``c`` of every ``w``; rows ``(w, c, most)`` come sorted by ``w``, then ``most`` descending.

    ``most`` bounds the characters that the two names can match, so once a pair is found that no later bound reaches,
    the rest of the name's rows are passed over.
    """
    name, best = None, None
    for batch in batches:
        found = []
        for w, c, most in zip(batch["w"], batch["c"], batch["most"]):
            if w != name:
                if best:
                    found.append((name, best[1], best[0]))
                name, best = w, None
            if 2.0 * most / (len(w) + len(c)) < (best[0] if best else cutoff):
                continue
            m = SequenceMatcher(None, c, w, autojunk=False)
            if m.quick_ratio() >= cutoff and (r := m.ratio()) >= cutoff:
                best = max(best, (r, c)) if best else (r, c)
        yield pd.DataFrame(found, columns=["name", "best_match", "ratio"])
    if best:
        yield pd.DataFrame([(name, best[1], best[0])], columns=["name", "best_match", "ratio"])


def _bounds(cutoff: float):
    """Integer forms of the length filter and the edit budget for a cutoff."""
    c = Fraction(cutoff).limit_denominator(10_000)
    # longer <= shorter * (2 - c) / c ; edits <= T * (1 - c)
    return c, (2 - c) / c, 1 - c


def _int_floor(col, frac: Fraction):
    return F.floor(col * F.lit(frac.numerator) / F.lit(frac.denominator)).cast("int")


def _int_ceil(col, frac: Fraction):
    return F.ceil(col * F.lit(frac.numerator) / F.lit(frac.denominator)).cast("int")


def _seq(lo, hi):
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))


def _most_edits(length: int, cutoff: float) -> int:
    """Edits between a string of this length and the longest partner it can have."""
    _, grow, budget = _bounds(cutoff)
    return int((length + int(length * grow)) * budget)


def _paired(length: int, cutoff: float) -> bool:
    """Whether a string of this length is found by two of its segments."""
    edits = _most_edits(length, cutoff)
    return edits <= MOST_EDITS_PAIRED and edits + 2 <= length <= LONGEST_PAIRED


def placements(cutoff: float) -> list[tuple[int, ...]]:
    """Where the first two surviving segments of a shorter string can sit in a longer one.

    Returns ``(l, lr, i, j, start_i, length_i, start_j, length_j, at_i, at_j)``: segments ``i`` and ``j`` of a string of
    length ``l``, and their starts in a partner of length ``lr``.  A shift by ``n`` positions takes ``n`` edits and every
    destroyed segment at least one, which leaves few places.  The list depends on the cutoff alone.
    """
    _, grow, budget = _bounds(cutoff)

    def edits(destroyed: int, shift: int) -> int:
        """The fewest insertions and deletions that do both; their number is even if the shift is."""
        least = max(destroyed, abs(shift))
        return least + (least - shift) % 2

    out = []
    for l in (n for n in range(1, LONGEST_PAIRED + 1) if _paired(n, cutoff)):
        m = _most_edits(l, cutoff) + 2
        edges = [k * (l // m) + max(0, k - (m - l % m)) for k in range(m + 1)]
        for lr in range(l, int(l * grow) + 1):
            tau = int((l + lr) * budget)
            shifts = range(-tau, tau + 1)
            out += [(l, lr, i, j, edges[i], edges[i + 1] - edges[i], edges[j], edges[j + 1] - edges[j],
                     edges[i] + first, edges[j] + second)
                    for i in range(m) for first in shifts if edits(i, first) <= tau
                    for j in range(i + 1, m) for second in shifts
                    if edits(i, first) + edits(j - i - 1, second - first) + abs(lr - l - second) <= tau]
    return out


def pairs_sharing_segments(names: DataFrame, column: str = "name", cutoff: float = 0.88) -> DataFrame:
    """Pairs ``(s, r)`` of distinct non-empty names that hold equal segments at possible places; pairs may repeat."""
    _, grow, budget = _bounds(cutoff)
    shrink = 1 / grow
    base = (names.select(F.col(column).alias("s")).where(F.col("s").isNotNull() & (F.length("s") > 0))
            .distinct().withColumn("l", F.length("s").cast("int")))
    longer = base.select(F.col("s").alias("r"), F.col("l").alias("lr"))

    # Two segments.  The places are a few thousand rows, whatever the names.
    places = names.sparkSession.createDataFrame(
        placements(cutoff), "l int, lr int, i int, j int, start_i int, length_i int, start_j int, length_j int, at_i int, at_j int")
    own = places.select("l", "i", "j", "start_i", "length_i", "start_j", "length_j").distinct()

    def two(name: str, first: str, second: str):
        part = lambda at, length: F.col(name).substr(F.col(at) + 1, F.col(length))
        return F.xxhash64("l", "i", "j", part(first, "length_i"), part(second, "length_j")).alias("key")

    index = base.join(F.broadcast(own), "l").select("s", two("s", "start_i", "start_j"))
    probe = longer.join(F.broadcast(places), "lr").select("r", two("r", "at_i", "at_j"))

    def geometry(df, length_col):
        longest = _int_floor(F.col(length_col), grow)
        return df.withColumn("m", _int_floor(F.col(length_col) + longest, budget) + 1)

    # One segment: each string's own ones, and the substrings where one of a shorter partner may sit.
    single = ~F.col("l").isin([n for n in range(1, LONGEST_PAIRED + 1) if _paired(n, cutoff)])
    one = lambda name, at: F.xxhash64("l", "i", F.col(name).substr(F.col(at) + 1, F.col("seg_len"))).alias("key")
    long_index = geometry(base.where(single), "l").withColumn("i", F.explode(F.sequence(F.lit(0), F.col("m") - 1)))
    long_index = _segments(long_index, "l").select("s", one("s", "start"))
    long_probe = longer.withColumn("l", F.explode(_seq(_int_ceil(F.col("lr"), shrink), F.col("lr")))).where(single)
    long_probe = geometry(long_probe, "l").withColumn("tau", _int_floor(F.col("l") + F.col("lr"), budget))
    long_probe = _segments(long_probe.withColumn("i", F.explode(F.sequence(F.lit(0), F.least("tau", F.col("m") - 1)))), "l")
    # Some segment ``i`` survives after exactly ``i`` edits, each a shift by one, and leaves the others for the rest.
    apart, rest = F.col("lr") - F.col("l"), F.col("tau") - F.col("i")
    least = F.greatest(-F.col("i"), apart - rest, -F.col("start"))
    lo = F.col("start") + least + F.pmod(least + F.col("i"), F.lit(2))
    hi = F.col("start") + F.least(F.col("i"), apart + rest, F.col("lr") - F.col("seg_len") - F.col("start"))
    places = F.when(lo <= hi, F.sequence(lo, hi, F.lit(2))).otherwise(F.array().cast("array<int>"))
    parts = F.array_distinct(F.transform(places, lambda p: F.col("r").substr(p + 1, F.col("seg_len"))))
    long_probe = long_probe.withColumn("part", F.explode(parts)).select("r", F.xxhash64("l", "i", "part").alias("key"))

    return index.union(long_index).join(probe.union(long_probe), "key").where(F.col("s") != F.col("r")).select("s", "r")


def near_pairs(names: DataFrame, column: str = "name", cutoff: float = 0.88) -> DataFrame:
    """Unordered pairs ``(a, b, edits)`` of distinct non-empty names whose edit distance lets them reach the cutoff."""
    partitions = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Long names of one pattern meet at many segments: stored, so that a pair is compared once and not per meeting.
    pairs = materialize(pairs_sharing_segments(names, column, cutoff)
                        .select(F.least("s", "r").alias("a"), F.greatest("s", "r").alias("b")).distinct()
                        .repartition(partitions), "pairs-sharing-segments")
    # The edit distance never exceeds the insert/delete distance, so this drops no qualifying pair.
    most = _int_floor(F.length("a") + F.length("b"), _bounds(cutoff)[2])
    return (pairs.withColumn("most", most).withColumn("edits", F.expr("levenshtein(a, b, most)"))
            .where("edits >= 0").select("a", "b", "edits"))


def ratio_candidates(names: DataFrame, column: str = "name", cutoff: float = 0.88) -> DataFrame:
    """Unordered candidate pairs ``(a, b)`` with ``a < b`` of distinct non-empty names."""
    return near_pairs(names, column, cutoff).select("a", "b")


def _segments(df: DataFrame, length_col: str) -> DataFrame:
    """Even partition of a length into ``m`` segments: start and length of segment ``i``."""
    l, m, i = F.col(length_col), F.col("m"), F.col("i")
    short = F.floor(l / m).cast("int")
    n_short = m - F.pmod(l, m)
    seg_len = short + F.when(i >= n_short, 1).otherwise(0)
    start = i * short + F.greatest(F.lit(0), i - n_short)
    return df.withColumn("seg_len", seg_len.cast("int")).withColumn("start", start.cast("int"))


def best_matches(names: DataFrame, column: str = "name", cutoff: float = 0.88) -> DataFrame:
    """For each name ``w``: the other name ``c`` maximising ``ratio(c, w)`` when at least ``cutoff``.

    Ties go to the greater ``c``.  Returns ``(name, best_match, ratio)``.
    """
    share_package_with_workers(names.sparkSession)
    distinct = materialize(names.select(F.col(column).alias("name")).distinct(), "names")
    # Both directions of a pair from one branch, so candidates are generated once.
    both = F.explode(F.array(F.struct(F.col("a").alias("c"), F.col("b").alias("w")),
                             F.struct(F.col("b").alias("c"), F.col("a").alias("w"))))
    # Matched characters come in pairs and are untouched by edits.
    most = F.floor((F.length("a") + F.length("b") - F.col("edits")) / 2).cast("int").alias("most")
    directed = near_pairs(distinct, "name", cutoff).select(both.alias("d"), most).select("d.w", "d.c", "most")
    # The exact ratio is CPU-bound Python: spread the names over all
    # shuffle partitions instead of letting small inputs coalesce into one task.
    partitions = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bound = F.col("most") / (F.length("w") + F.length("c"))
    return (directed.repartition(partitions, "w").sortWithinPartitions("w", bound.desc())
            .mapInPandas(partial(_best_per_name, cutoff=float(cutoff)), "name string, best_match string, ratio double"))
