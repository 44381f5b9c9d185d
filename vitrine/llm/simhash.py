"""Near-duplicate texts by SimHash fingerprints that meet at anchor points of a covering code.

The 64 bits are divided into parts so that two fingerprints within the allowed distance differ by at most one bit
in some part.  In each part the words of a Hamming code are the anchors: every pattern lies within one bit of an
anchor, so both fingerprints lie within two bits of the anchor nearest to either.  Each fingerprint is therefore
copied to all anchors within two bits (one or sixteen) and compared only with others at the same anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.components import connected_components
from vitrine.session import materialize

SEED = 42
BITS = 64


def fingerprint(text: bytes | None, shingle: int) -> int:
    """Majority of the bits of all shingles' hashes; 0 for a text without words."""
    found = (text or b"").lower().split()  # bytes.lower changes A to Z only
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[min(shingle, len(found)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, last)], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        ones += np.unpackbits(hashes[i:i + (1 << 14)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(
            axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, fp)`` of every row; ``fp`` holds the 64 bits as a signed long."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps)], names=["doc_id", "fp"])

    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("binary")).mapInArrow(
        hashed, "doc_id long, fp long")


def anchors(fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all anchors near each fingerprint, and the row each belongs to."""
    parts = max_bits // 2 + 1
    width = BITS // parts
    r = (width + 1).bit_length() - 1
    n = 2 ** r - 1  # the code's length; further bits of the part are not used for grouping
    moves = np.zeros((n + 1, (n + 1) // 2), np.uint64)  # by syndrome: the flips that lead to an anchor
    for s in range(1, n + 1):
        moves[s] = [1 << (s - 1), *((1 << (i - 1)) | (1 << ((i ^ s) - 1)) for i in range(1, n + 1) if 0 < i ^ s and i < i ^ s)]
    keys, rows = [], []
    for part in range(parts):
        bits = (fps >> np.uint64(part * width)) & np.uint64(2 ** n - 1)
        syndrome = np.zeros(len(fps), np.int64)
        for j in range(r):
            mask = sum(1 << (i - 1) for i in range(1, n + 1) if i >> j & 1)
            syndrome |= (np.bitwise_count(bits & np.uint64(mask)) & 1).astype(np.int64) << j
        near = bits[:, None] ^ moves[syndrome]
        real = (syndrome[:, None] > 0) | (np.arange(near.shape[1]) == 0)
        key = near * np.uint64(0x9E3779B97F4A7C15) + np.uint64(part) if n > 56 else near | np.uint64(part) << np.uint64(n)
        keys.append(key[real])
        rows.append(np.nonzero(real)[0])
    return np.concatenate(keys).astype(np.uint64).view(np.int64), np.concatenate(rows)


def forest(anchor: np.ndarray, fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what is within ``max_bits`` at the same anchor; at most one fewer than fingerprints."""
    root = np.arange(len(fps))
    links: list[tuple[int, int]] = []

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    active, step = np.arange(len(fps)), 1
    while True:
        active = active[active + step < len(fps)]
        active = active[anchor[active] == anchor[active + step]]
        if not len(active):
            return links
        near = active[np.bitwise_count(fps[active] ^ fps[active + step]) <= max_bits]
        for i in near[root[near] != root[near + step]].tolist():
            a, b = find(i), find(i + step)
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((i, i + step))
        step += 1


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``(a, b)``: links that join all of ``distinct(fp)`` within ``max_bits`` of each other into groups."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column(0).to_numpy().view(np.uint64)
            for i in range(0, len(fps), 4096):
                keys, rows = anchors(fps[i:i + 4096], max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(fps[i:i + 4096][rows].view(np.int64))],
                                                 names=["anchor", "fp"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by anchor; the last anchor of a batch waits for the next one."""
        rest = [np.empty(0, np.int64), np.empty(0, np.int64)]

        def linked(anchor, fps):
            found = np.array(forest(anchor, fps.view(np.uint64), max_bits), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(fps[found[:, 0]]), pa.array(fps[found[:, 1]])], names=["a", "b"])

        for batch in batches:
            anchor, fps = (np.concatenate([r, batch.column(i).to_numpy()]) for i, r in enumerate(rest))
            whole = np.searchsorted(anchor, anchor[-1]) if len(anchor) else 0
            rest = [anchor[whole:], fps[whole:]]
            yield linked(anchor[:whole], fps[:whole])
        yield linked(*rest)

    spread_out = distinct.select("fp").mapInArrow(spread, "anchor long, fp long")
    return (spread_out.repartition("anchor").sortWithinPartitions("anchor", "fp")
            .mapInArrow(compare, "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, shingle: int, max_bits: int, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others, by ``max_bits`` or fewer bits.

    Returns ``doc_id``, ``fp`` (the fingerprint as a signed long) and ``component_id``, the smallest id of the
    group, one row per input row.  Null and empty texts have fingerprint 0 and are linked like any other; a text
    shorter than a shingle counts as one shingle.  An empty table gives no rows.
    """
    rows = materialize(fingerprints(docs, shingle, id_column, text_column), "fingerprints")
    distinct = rows.groupBy("fp").agg(F.min("doc_id").alias("first_doc"))
    links = materialize(near_links(distinct, max_bits), "fingerprint-links")
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("key")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("key")))
    groups = connected_components(ends.select("node"), ends)
    named = distinct.join(groups, distinct["fp"] == groups["node"], "left").select(
        "fp", "first_doc", F.coalesce("component", "fp").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    return rows.join(named.join(smallest, "component").select("fp", "component_id"), "fp").select(
        "doc_id", "fp", "component_id")
