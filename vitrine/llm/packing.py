"""Pack tokenised documents into as few fixed-length training sequences as possible.

Documents longer than a sequence are cut; every piece then goes to the sequence whose free space fits it best.
Pieces of one length are interchangeable, so the rounds run over lengths instead of rows: each round takes the
longest pieces left, finds the successor of their length among the gaps, matches pieces and gaps by rank, and
updates the gaps.  The table of lengths never exceeds the sequence length; ranking the rows and placing them are
distributed.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import number_within
from vitrine.session import materialize

END_OF_DOCUMENT = b"\0\0\0\0"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Cut every document's tokens, followed by id 0, into pieces of at most ``capacity``.

    ``tokenizer`` is the JSON definition of a tokenizer that drops white space.  Returns the id, ``piece``,
    ``start``, ``length`` and ``ids_crc32``.  A null or empty text is one piece holding id 0 alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from vitrine.llm.tokens import word_tokens
        vocabulary = word_tokens(shared.value)
        for batch in batches:
            out: list[tuple] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = vocabulary.encode(text.as_py()) + END_OF_DOCUMENT
                n = len(ids) // 4
                out += [(doc, i // capacity, i, min(capacity, n - i), zlib.crc32(ids[4 * i:4 * (i + capacity)]))
                        for i in range(0, n, capacity)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)] if out else [
                pa.array([], t) for t in types], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("binary")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def match_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit rounds over ``length -> pieces``.

    Returns ``(length, first rank, ranks, per sequence, first sequence, offset)``: the pieces of that length with
    these ranks go, ``per sequence`` at a time, to consecutive sequences from ``first sequence`` at ``offset``.
    """
    free: list[int] = []  # sizes of gaps in ascending order
    gaps: dict[int, list[tuple[int, int]]] = {}  # size -> runs of sequences (first, number) with that much free
    placed, sequences = [], 0

    def open_gap(size: int, first: int, number: int) -> None:
        if size and number:
            if size not in gaps:
                bisect.insort(free, size)
                gaps[size] = []
            gaps[size].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(free, length)  # the successor: the smallest gap that fits
            if at < len(free):
                size = free[at]
                first, number = gaps[size].pop()
                if not gaps[size]:
                    del gaps[size], free[at]
            else:
                size, first, number = capacity, sequences, max(1, left // (capacity // length))
                sequences += number
            each = min(size // length, left)
            full = min(number, left // each)
            placed.append((length, rank, full * each, each, first, capacity - size))
            open_gap(size - each * length, first, full)
            open_gap(size, first + full, number - full)
            rank, left = rank + full * each, left - full * each
    return placed


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``; all other columns stay.

    ``pieces`` holds ``length`` from 1 to ``capacity``, ``doc_id`` and ``piece``.  Pieces in a sequence follow each
    other without gaps from offset 0.  Repeated rows are packed one by one.  An empty table gives no rows.
    """
    pieces = materialize(pieces, "pack-pieces")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    placed = pieces.sparkSession.createDataFrame(
        match_lengths(counts, capacity),
        "p_length long, first_rank long, ranks long, each long, first_sequence long, first_offset long")
    ranked = number_within(pieces.withColumn("__order", F.xxhash64("doc_id", "piece")), "length", "__order",
                           max(counts.values(), default=0), "rank")
    step = F.col("rank") - F.col("first_rank")
    fits = (F.col("length") == F.col("p_length")) & (step >= 0) & (step < F.col("ranks"))
    # At most a few rows per length, however many documents there are.
    return ranked.join(F.broadcast(placed), fits).select(
        *pieces.columns, (F.col("first_sequence") + F.floor(step / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + step % F.col("each") * F.col("length")).cast("long").alias("offset"))
