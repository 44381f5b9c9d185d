"""Remove byte strings that repeat anywhere in the corpus, settled by suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitrine.llm.repeats import (CROWD, Span, byte_places, byte_windows, finer, merged, numbered_texts, repeated_spans, rest_of,
                                 window_hashes)
from vitrine.llm.suffix_array import repeated_starts


def settle_bytes(texts: list[bytes], again: list[bool], window: int) -> list[list[Span]]:
    """Spans of each text covered by windows found more than once among the texts.

    Windows with a unique hash cannot repeat and are left out.  The pieces that remain, two copies at most of each,
    go through one suffix array, in which equal windows are neighbours.
    """
    lengths = np.array([len(t) for t in texts])
    hashes = window_hashes(np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64), window)
    ends = np.cumsum(lengths)
    own = np.concatenate([np.arange(e - n, e - window + 1) for e, n in zip(ends.tolist(), lengths.tolist())])
    order = np.argsort(hashes[own], kind="stable")
    ranked = hashes[own][order]
    equal = ranked[1:] == ranked[:-1]
    twice = np.zeros(len(own), bool)
    twice[order[1:][equal]] = twice[order[:-1][equal]] = True
    spans: list[list[Span]] = [[] for _ in texts]
    if not twice.any():
        return spans
    starts = own[twice]
    breaks = np.flatnonzero(np.diff(starts) > 1)
    runs = zip(starts[np.concatenate([[0], breaks + 1])].tolist(), starts[np.concatenate([breaks, [len(starts) - 1]])].tolist())
    places: dict[bytes, list[tuple[int, int]]] = {}
    for a, b in runs:
        k = int(np.searchsorted(ends, a, "right"))
        base = int(ends[k] - lengths[k])
        places.setdefault(texts[k][a - base:b - base + window], []).append((k, a - base))
    pieces = [p for p, at in places.items() for _ in at[:2]]
    found = dict(zip(pieces, repeated_starts(pieces, window)))
    for piece, at in places.items():
        for i in found[piece]:
            for k, start in at:
                spans[k].append((start + i, start + i + window))
    return [merged(x) for x in spans]


def remove_repeated_bytes(docs: DataFrame, window: int, id_column: str = "doc_id", text_column: str = "text",
                          crowd: int = CROWD) -> DataFrame:
    """Remove every byte covered by a ``window``-byte string that also starts anywhere else in the table.

    Strings never cross documents, may overlap their own repeats, and are judged on the input.  Returns the id,
    ``n_bytes``, ``removed`` (the maximal spans taken out, in bytes) and ``kept`` (the remaining bytes), one row per
    input row.  Null texts count as empty; an empty table gives no rows.
    """
    texts = numbered_texts(docs, id_column, text_column)
    spans = repeated_spans(texts.select("row", "text"), finer(byte_places, byte_windows, window),
                           partial(settle_bytes, window=window), crowd)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts_, found = (batch.column(i) for i in range(3))
            removed, kept = [], []
            for text, spans_ in zip(texts_, found.to_pylist()):
                removed.append(merged((s["start"], s["stop"]) for s in spans_ or ()))
                kept.append(b"".join(rest_of(text.as_py(), removed[-1])))
            yield pa.RecordBatch.from_arrays([
                ids, pa.array([len(t.as_py()) for t in texts_], pa.int64()),
                pa.array([[{"start": a, "stop": b} for a, b in r] for r in removed],
                         pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"])

    return texts.join(spans, "row", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, removed array<struct<start: int, stop: int>>, kept binary")
