"""Find every stretch of text that is repeated anywhere in a corpus, exactly.

A window is a string of fixed length, in bytes or in words.  Each window has an anchor: the short string in it with
the smallest hash.  Equal windows have equal anchors, so only places with equal anchors can hold repeats.  A place is
the range of text whose windows share one anchor occurrence.

1. Every different text lists its places; anchors that occur once are dropped by a count.  A text that several
   documents hold is repeated as a whole.
2. Places whose whole text occurs again are repeated as they are; no text is moved for them.
3. What is left are places that agree only in part, at the ends of repeated passages.  One copy of each such text
   goes to the task of its anchor, where a ``settle`` function finds the repeated spans.
4. An anchor with more than ``CROWD`` such texts, as at the ends of a notice that stands in countless documents, would
   grow one task without end.  These texts go through the same steps again with longer anchors, which part them into
   a few shorter places each; at last an anchor is a whole window.

Documents are recognised by a hash of their text, so the work grows with the different texts, not with their copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import materialize

MIX = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(MIX), -1, 2 ** 64))
FACTORS = [np.uint64(x) for x in (0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
TOP = np.iinfo(np.uint64).max
# Different texts around one anchor that one task settles together.
CROWD = 1000
# Windows in one place.  Only text that repeats itself at a short distance has more; its parts are places of their own,
# most of them equal.
LONGEST_PLACE = 1024
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

# (starts, stops, anchors, contents, folded): byte ranges of a text's places, hashes of their anchor and of all their
# text, and whether the anchor may occur several times in the place, so that its windows may repeat each other.
Places = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]
Find = Callable[[bytes], Places | None]
Span = tuple[int, int]


def mixed(h: np.ndarray) -> np.ndarray:
    h = h ^ (h >> np.uint64(32))
    h = h * FACTORS[0]
    return h ^ (h >> np.uint64(29))


def window_hashes(data: np.ndarray, window: int) -> np.ndarray:
    """A hash of every ``window`` neighbouring bytes, equal for equal strings."""
    powers = np.cumprod(np.full(len(data), MIX, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers)])
    return mixed((sums[window:] - sums[:-window]) * np.cumprod(np.full(len(data) - window + 1, INVERSE, np.uint64)))


def window_minima(h: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of every ``width`` neighbours."""
    rows = np.concatenate([h, np.full(-len(h) % width, TOP, np.uint64)]).reshape(-1, width)
    forward = np.minimum.accumulate(rows, axis=1).ravel()
    backward = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:len(h) - width + 1], forward[width - 1:len(h)])


def anchored(grams: np.ndarray, windows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same anchor: first window, last window, anchor, whether it may occur repeatedly."""
    width = len(grams) - windows + 1
    smallest = window_minima(grams, width)
    change = np.flatnonzero(smallest[1:] != smallest[:-1])
    first = np.concatenate([[0], change + 1])
    anchor = smallest[first]
    # A gram is an anchor if it equals the largest minimum of the windows that hold it.
    edge = np.full(width - 1, TOP, np.uint64)
    at = np.flatnonzero(~window_minima(np.concatenate([edge, ~smallest, edge]), width) == grams)
    close = (grams[at[1:]] == grams[at[:-1]]) & (at[1:] - at[:-1] <= width)  # in one run of windows
    last = np.concatenate([change, [len(smallest) - 1]])
    parts = (last - first) // LONGEST_PLACE + 1
    run = np.repeat(np.arange(len(first)), parts)
    start = first[run] + LONGEST_PLACE * (np.arange(len(run)) - np.repeat(np.cumsum(parts) - parts, parts))
    return (start, np.minimum(start + LONGEST_PLACE - 1, last[run]), anchor[run],
            np.isin(anchor, grams[at[1:][close]])[run])


def byte_places(text: bytes, window: int, length: int = 16) -> Places | None:
    """Places of ``window``-byte windows; anchors are ``length`` bytes long."""
    if len(text) < window:
        return None
    if length == 16:
        eight = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
        grams = mixed(eight[:-8] * MIX + mixed(eight[8:] * FACTORS[1]))
    else:
        grams = window_hashes(np.frombuffer(text, np.uint8).astype(np.uint64), length)
    first, last, anchor, folded = anchored(grams, len(text) - window + 1)
    stop = last + window
    view = memoryview(text)
    content = [xxhash.xxh64_intdigest(view[a:b]) for a, b in zip(first.tolist(), stop.tolist())]
    return first, stop, anchor, np.array(content, np.uint64), folded


def word_places(text: bytes, window: int, length: int = 8) -> Places | None:
    """Places of windows of ``window`` words, whatever white space parts them; anchors are ``length`` words long."""
    data = np.frombuffer(text, np.uint8)
    inside = np.concatenate([[False], ~SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begin, end = edges[::2], edges[1::2]
    if len(begin) < window:
        return None
    digest = xxhash.xxh64_intdigest
    names = np.array([digest(w) for w in text.split()], np.uint64)
    n = len(names) - length + 1
    grams = names[:n] * MIX
    for i in range(1, length):
        grams = mixed(grams + names[i:i + n])
    first, last, anchor, folded = anchored(grams, len(names) - window + 1)
    content = [digest(names[a:b + window]) for a, b in zip(first.tolist(), last.tolist())]
    return begin[first], end[last + window - 1], anchor, np.array(content, np.uint64), folded


def single_windows(starts: np.ndarray, stops: np.ndarray, hashes: list[int]) -> Places:
    """Every window as a place of its own, with itself as anchor."""
    own = np.array(hashes, np.uint64)
    return starts, stops, own, own, np.zeros(len(own), bool)


def byte_windows(text: bytes, window: int) -> Places:
    view, starts = memoryview(text), np.arange(len(text) - window + 1)
    return single_windows(starts, starts + window, [xxhash.xxh64_intdigest(view[i:i + window]) for i in starts.tolist()])


def word_windows(text: bytes, window: int) -> Places:
    inside = np.concatenate([[False], ~SPACE[np.frombuffer(text, np.uint8)], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    names = np.array([xxhash.xxh64_intdigest(w) for w in text.split()], np.uint64)
    hashes = [xxhash.xxh64_intdigest(names[i:i + window]) for i in range(len(names) - window + 1)]
    return single_windows(edges[::2][:len(hashes)], edges[1::2][window - 1:], hashes)


def finer(places: Callable[..., Places | None], windows: Callable[..., Places], window: int) -> list[Find]:
    """Ways to list a text's places, with anchors from short ones up to a whole window."""
    longer = [partial(places, window=window, length=window - window // part) for part in (3, 16)]
    return [partial(places, window=window), *longer, partial(windows, window=window)]


def repeated_spans(texts: DataFrame, finders: list[Find], settle: Callable[[list[bytes], list[bool]], list[list[Span]]],
                   crowd: int = CROWD) -> DataFrame:
    """``texts(row, text)`` -> ``(row, spans)``: byte ranges that repeated windows cover, unordered, may overlap.

    Rows with equal ``row`` are copies of one text and share one row of the result.
    ``settle`` gets the different texts found around one anchor, and whether each occurs more than once, and
    returns the spans of each text that are covered by windows found more than once.  ``finders`` list the places of
    one text, each with longer anchors than the one before, for the texts that had more than ``crowd`` others around theirs.
    """
    several_rows = materialize(texts.groupBy("row").agg(F.count("*").alias("n")).where("n > 1").select("row"), "copied-rows")
    copies = materialize(texts.join(several_rows, "row", "left_semi").dropDuplicates(["row"]), "copied-texts")
    different = (texts.join(several_rows, "row", "left_anti").withColumn("copied", F.lit(False))
                 .unionByName(copies.withColumn("copied", F.lit(True))))
    spans = spans_of_parts(different.withColumn("at", F.lit(0)), finders, settle, crowd)
    # Stored, so that the caller's join can split the copies of a frequent text over tasks.
    return materialize(spans.groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("spans")), "repeated-spans")


def spans_of_parts(parts: DataFrame, finders: list[Find], settle: Callable[[list[bytes], list[bool]], list[list[Span]]],
                   crowd: int) -> DataFrame:
    """``parts(row, at, text, copied)`` -> ``(row, start, stop)``: the repeated spans of different parts of the rows.

    A part starts at byte ``at`` of its row.  Copied ones are repeated as a whole.
    """
    find = finders[0]

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list[np.ndarray]] = [[] for _ in range(8)]
            rows, ats, copies = (batch.column(i).to_pylist() for i in (0, 1, 3))
            for row, at, text, copied in zip(rows, ats, batch.column(2), copies):
                places = find(text.as_py())
                if places:
                    n, (starts, stops, *rest) = len(places[0]), places
                    values = (np.full(n, row, np.int64), np.full(n, at), at + starts, at + stops, *rest, np.full(n, copied))
                    for column, value in zip(out, values):
                        column.append(value)
            kinds = (np.int64, np.int32, np.int32, np.int32, np.uint64, np.uint64, np.bool_, np.bool_)
            columns = [np.concatenate(c).astype(k) if c else np.empty(0, k) for c, k in zip(out, kinds)]
            yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns],
                                             names=["row", "at", "start", "stop", "anchor", "content", "folded", "copied"])

    def settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by anchor; an anchor's texts are settled when the next anchor begins.

        Texts of crowded anchors are passed on as they are.
        """
        anchor, group = None, []
        found: list[tuple[int, int, int]] = []

        def close() -> None:
            if group:
                for (row, start, _, again), spans in zip(group, settle([g[2] for g in group], [g[3] for g in group])):
                    if not again:
                        found.extend((row, start + a, start + b) for a, b in spans)

        def batch_of(row, start, stop, text) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(row, pa.int64()), pa.array(start, pa.int32()), pa.array(stop, pa.int32()),
                                               pa.array(text, pa.binary())], names=["row", "start", "stop", "text"])

        def settled_so_far() -> pa.RecordBatch:
            table = np.array(found, np.int64).reshape(-1, 3)
            found.clear()
            return batch_of(*table.T, [None] * len(table))

        for batch in batches:
            many = batch.filter(batch.column(5))
            yield batch_of(*(many.column(i).to_pylist() for i in (1, 2)), [None] * len(many), many.column(3).to_pylist())
            few = batch.filter(pc.invert(batch.column(5)))
            for key, row, start, text, again in zip(*(few.column(i).to_pylist() for i in range(5))):
                if key != anchor:
                    close()
                    anchor, group = key, []
                group.append((row, start, text, again))
            yield settled_so_far()
        close()
        yield settled_so_far()

    places = materialize(parts.select("row", "at", "text", "copied").mapInArrow(
        listed, "row long, at int, start int, stop int, anchor long, content long, folded boolean, copied boolean"), "places")
    copied = places.where("copied").groupBy("row").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    anchors = (places.groupBy(F.col("anchor").alias("a")).agg(
        F.count("*").alias("n"), F.max("folded").alias("folds"), (F.min("content") == F.max("content")).alias("same"))
               .where("n > 1 or folds").select("a", F.expr("n > 1 and same").alias("alike")))
    again = materialize(places.join(anchors, F.col("anchor") == F.col("a")).drop("a"), "places-again")
    if len(finders) == 1:  # places are single windows, equal where their anchors are
        return again.select("row", "start", "stop")
    differ = again.where(~F.col("alike"))
    kinds = materialize(differ.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("row", "at", "start", "stop")).alias("one")), "place-kinds")
    several = kinds.where("n > 1").select(F.col("anchor").alias("a"), F.col("content").alias("c"))
    whole = again.where("alike").select("row", "start", "stop").unionByName(
        differ.join(several, (F.col("anchor") == F.col("a")) & (F.col("content") == F.col("c")), "left_semi")
        .select("row", "start", "stop"))
    crowds = kinds.groupBy(F.col("anchor").alias("crowd")).agg(F.count("*").alias("texts")).where(F.col("texts") > crowd)
    wanted = kinds.join(crowds, F.col("anchor") == F.col("crowd"), "left").select(
        F.col("one.row").alias("r"), F.col("one.at").alias("t"), "anchor", "one.start", "one.stop", (F.col("n") > 1).alias("again"),
        F.col("crowd").isNotNull().alias("crowded"), F.when(F.col("crowd").isNotNull(), F.col("content")).alias("part"))
    partly = materialize(
        parts.join(wanted, (F.col("row") == F.col("r")) & (F.col("at") == F.col("t")))
        .select("anchor", "row", "start", F.expr("substring(text, start - at + 1, stop - start)").alias("text"), "again",
                "crowded", "part")
        .repartition("anchor", "part").sortWithinPartitions("anchor").drop("part")
        .mapInArrow(settled, "row long, start int, stop int, text binary"), "repeated-parts")
    spans = whole.unionByName(copied).unionByName(partly.where("text is null").select("row", "start", "stop"))
    # Equal windows have equal anchors, so all that a window of a crowded text can equal is in these texts too.
    crowded = partly.where("text is not null").select("row", F.col("start").alias("at"), "text", F.lit(False).alias("copied"))
    return spans if crowded.isEmpty() else spans.unionByName(spans_of_parts(crowded, finders[1:], settle, crowd))


def merged(spans: Iterable[Span]) -> list[Span]:
    """Overlapping and touching spans joined, in order."""
    out: list[Span] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def rest_of(text: bytes, spans: list[Span]) -> list[bytes]:
    """What lies outside the spans, in order."""
    edges = [0, *(x for span in spans for x in span), len(text)]
    return [text[a:b] for a, b in zip(edges[::2], edges[1::2])]


def numbered_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``(doc_id, row, text)`` with the text as UTF-8 bytes, empty for null."""
    text = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text).alias("row"), text.alias("text"))
