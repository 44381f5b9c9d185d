"""Remove word sequences that repeat anywhere in the corpus, found by parsing texts against indexed references."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from vitrine.llm.repeats import CROWD, Span, finer, merged, numbered_texts, repeated_spans, rest_of, word_places, word_windows

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def parse(texts: list[list[bytes]], window: int) -> list[list[Span]]:
    """Greedy factors of at least ``window`` words, per text, against all texts as one reference block.

    The block's index knows the first two places of every window.  A factor starts where a window occurs elsewhere
    and runs on for as long as both places agree.  The greedy choice may hide a repeat that crosses the factor's
    end, so parsing resumes at the first window that does.
    """
    index: dict[bytes, list[tuple[int, int]]] = {}
    for k, words in enumerate(texts):
        for i in range(len(words) - window + 1):
            places = index.setdefault(b" ".join(words[i:i + window]), [])
            if len(places) < 2:
                places.append((k, i))
    out: list[list[Span]] = []
    for k, words in enumerate(texts):
        factors, i = [], 0
        while i <= len(words) - window:
            other = next((p for p in index[b" ".join(words[i:i + window])] if p != (k, i)), None)
            if other is None:
                i += 1
                continue
            reference, at = texts[other[0]], other[1] - i
            end = i + window
            while end < len(words) and at + end < len(reference) and words[end] == reference[at + end]:
                end += 1
            factors.append((i, end))
            i = end - window + 1
        out.append(factors)
    return out


def settle_words(texts: list[bytes], again: list[bool], window: int) -> list[list[Span]]:
    """Byte spans of each text covered by its factors."""
    out = []
    for text, factors in zip(texts, parse([t.split() for t in texts], window)):
        at = [m.span() for m in WORD.finditer(text)] if factors else []
        out.append([(at[a][0], at[b - 1][1]) for a, b in factors])
    return out


def remove_repeated_words(docs: DataFrame, window: int, id_column: str = "doc_id", text_column: str = "text",
                          crowd: int = CROWD) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts anywhere else in the table.

    Words are runs of characters other than ASCII white space.  Sequences never cross documents, may overlap their
    own repeats, and are judged on the input.  Returns the id, ``n_words``, ``n_removed`` and ``kept``, the remaining
    words joined by one space, one row per input row.  Null texts have no words; an empty table gives no rows.
    """
    texts = numbered_texts(docs, id_column, text_column)
    spans = repeated_spans(texts.select("row", "text"), finer(word_places, word_windows, window),
                           partial(settle_words, window=window), crowd)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts_, found = (batch.column(i) for i in range(3))
            words, removed, kept = [], [], []
            for text, spans_ in zip(texts_, found.to_pylist()):
                data = text.as_py()
                left = b" ".join(rest_of(data, merged((s["start"], s["stop"]) for s in spans_ or ()))).split()
                words.append(len(data.split()))
                removed.append(words[-1] - len(left))
                kept.append(b" ".join(left).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([ids, pa.array(words, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    return texts.join(spans, "row", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string")
