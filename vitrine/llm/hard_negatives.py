"""Mine hard negatives: vectors of other labels that score close below an anchor's positives.

Vectors are dealt into buckets of similar length, and every bucket keeps each coordinate of its directions as a sorted
list.  An anchor first scores a few vectors from the ends of those lists; the best of them set a lower limit on what
can still be among its best.  With that limit, each of the anchor's strongest coordinates allows only a range of
values.  Vectors that lie in all ranges are scored exactly.  Buckets that are too short to reach a limit are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import materialize

BUCKET_VECTORS = 8192
FOCUS = 4
FIRST_LOOKS = 64
# Above this share of a bucket, scoring all of it costs less than intersecting lists.
WORTH_INTERSECTING = 0.25
ROUNDING = 1e-9

WANTED = "array<struct<key: bigint, low: double, high: double>>"
FOUND = "anchor_id long, key long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


class Bucket:
    """Vectors of similar length with the sorted coordinate lists of their directions."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        lengths = np.linalg.norm(self.vectors, axis=1)
        self.longest = lengths.max()
        directions = (self.vectors / np.where(lengths > 0, lengths, 1)[:, None]).T
        self.order = np.argsort(directions, axis=1)
        self.values = np.take_along_axis(directions, self.order, axis=1)

    def candidates(self, anchor: np.ndarray, allowed: np.ndarray, wanted: list[dict], k: int) -> np.ndarray | None:
        """Rows that may be among the ``k`` best of some wanted range; None stands for all rows."""
        length = np.linalg.norm(anchor)
        if not length or not self.longest:
            return None
        direction = anchor / length
        focus = np.argsort(-np.abs(direction))[:FOCUS]
        looks = np.unique([self.order[f][::-1 if direction[f] > 0 else 1][:FIRST_LOOKS] for f in focus])
        scores = np.sort((self.vectors[looks] @ anchor)[allowed[looks]])
        limits = []
        for w in wanted:
            inside = scores[(scores >= w["low"]) & (scores <= w["high"])]
            limits.append(inside[-k] if len(inside) >= k else w["low"])
        limit = min(limits) / (length * self.longest) - ROUNDING
        if limit <= 0:
            return None
        if limit > 1:
            return np.empty(0, np.int64)
        angle, spread = np.arccos(np.clip(direction[focus], -1, 1)), np.arccos(limit)
        low = np.cos(np.minimum(angle + spread, np.pi)) - ROUNDING
        high = np.cos(np.maximum(angle - spread, 0)) + ROUNDING
        ranges = sorted((self.order[f][np.searchsorted(self.values[f], a):np.searchsorted(self.values[f], b, "right")]
                         for f, a, b in zip(focus, low, high)), key=len)
        if len(ranges[0]) > WORTH_INTERSECTING * len(self.ids):
            return None
        inside = np.zeros(len(self.ids), np.int8)
        for found in ranges:
            inside[found] += 1
        return ranges[0][inside[ranges[0]] == len(ranges)]

    def best(self, anchor_id: int, label: int, anchor: np.ndarray, wanted: list[dict], k: int, same: bool):
        """``(key, rows, scores)``: for every wanted range the ``k`` best allowed rows whose score lies inside."""
        allowed = ((self.labels == label) == same) & (self.ids != anchor_id)
        rows = self.candidates(anchor, allowed, wanted, k)
        rows = np.flatnonzero(allowed) if rows is None else np.sort(rows[allowed[rows]])
        scores = self.vectors[rows] @ anchor
        near = scores >= min(w["low"] for w in wanted)
        rows, scores = rows[near], scores[near]
        best = np.argsort(-scores, kind="stable")  # rows are in order of id, so equal scores stay so
        rows, scores = rows[best], scores[best]
        for w in wanted:
            first, last = np.searchsorted(-scores, -w["high"]), np.searchsorted(-scores, -w["low"], "right")
            yield w["key"], rows[first:min(last, first + k)], scores[first:min(last, first + k)]


def stretches(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Slices of the batches in which the first ``keys`` columns stay the same, with those values."""
    for batch in batches:
        if batch.num_rows:
            values = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)])
            edges = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for a, b in zip(edges, edges[1:]):
                yield tuple(values[:, a].tolist()), batch.slice(a, b - a)


def matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def best_matches(buckets: DataFrame, anchors: DataFrame, k: int, same: bool) -> DataFrame:
    """``(anchor_id, key, vec_id, score)``: the ``k`` best rows per anchor and wanted range of scores.

    ``anchors`` has the columns of ``buckets`` and ``wanted``.  Every bucket's lists are built once, by the task that
    reads it; the anchors follow in the same sorted partition and pass through one batch at a time.
    """
    longest = buckets.groupBy("size", "bucket").agg(F.max("length").alias("longest"))
    heads = longest.groupBy().agg(F.collect_list(F.struct("size", "bucket", "longest")).alias("heads"))  # one row
    reach = F.array_min(F.transform("wanted", lambda w: w["low"])) * (1 - ROUNDING) - ROUNDING
    worth = lambda h: (h["size"] == F.col("size")) & (h["longest"] * F.col("length") >= reach)
    asked = (anchors.drop("bucket").crossJoin(F.broadcast(heads)).withColumn("to", F.explode(F.filter("heads", worth)))
             .select("size", F.col("to.bucket").alias("bucket"), F.lit(1).alias("asks"), "id", "label", "v", "wanted"))
    held = buckets.select("size", "bucket", F.lit(0).alias("asks"), "id", "label", "v", F.lit(None).cast(WANTED).alias("wanted"))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, parts, bucket = None, [], None
        for (size, number, asks), part in stretches(batches, 3):
            ids, labels, vectors = part.column(3).to_numpy(), part.column(4).to_numpy(), matrix(part.column(5), part.num_rows)
            if not asks:
                if at != (size, number):
                    at, parts, bucket = (size, number), [], None
                parts.append((ids, labels, vectors))
                continue
            if bucket is None:
                bucket, parts = Bucket(*map(np.concatenate, zip(*parts))), []
            found = [(i, key, bucket.ids[rows], scores)
                     for i, label, v, wanted in zip(ids, labels, vectors, part.column(6).to_pylist())
                     for key, rows, scores in bucket.best(i, label, v, wanted, k, same)]
            counts = [len(f[2]) for f in found]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat([f[0] for f in found], counts)), pa.array(np.repeat([f[1] for f in found], counts)),
                pa.array(np.concatenate([f[2] for f in found])), pa.array(np.concatenate([f[3] for f in found]))],
                names=["anchor_id", "key", "vec_id", "score"])

    found = (held.union(asked).repartition("size", "bucket").sortWithinPartitions("size", "bucket", "asks")
             .mapInArrow(answer, FOUND))
    order = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95, id_column: str = "vec_id",
                   vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """For every anchor and each of its best ``positives``, the best ``negatives`` that are hard but not too hard.

    Scores are inner products; higher ones come first and ties go to the smaller id.  Positives are other rows of the
    anchor's label.  A negative has another label and a score of ``least_percent`` to ``most_percent`` of the
    positive's.  Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``.  ``is_anchor`` is a condition on the id column.

    Rows take no part when the id, the label or the vector is null, the vector is empty, or a component is null or not
    finite.  Of rows that share an id one takes part, that with the smallest label and vector.  Only vectors of the
    same number of components are compared.  Anchors without positives or without negatives in range give no rows.
    """
    id_, label, v = F.col(id_column), F.col(label_column), F.col(vector_column)
    rows = materialize(vectors.where(id_.isNotNull() & label.isNotNull() & usable(v))
                       .groupBy(id_.cast("long").alias("id"))
                       .agg(F.min(F.struct(label.cast("long").alias("label"), v.cast("array<double>").alias("v"))).alias("row"))
                       .select("id", "row.label", "row.v"), "labelled-vectors")
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    count = max(1, -(-rows.count() // BUCKET_VECTORS))
    buckets = materialize(rows.withColumns({"size": F.size("v"), "length": length})
                          .repartitionByRange(count, "size", "length", F.xxhash64("id"))
                          .withColumn("bucket", F.spark_partition_id()), "length-buckets")
    anchors = buckets.withColumnRenamed("id", id_column).where(is_anchor).withColumnRenamed(id_column, "id")
    any_score = F.array(F.struct(F.lit(0).cast("long").alias("key"), F.lit(float("-inf")).alias("low"),
                                 F.lit(float("inf")).alias("high"))).cast(WANTED)
    near = materialize(best_matches(buckets, anchors.withColumn("wanted", any_score), positives, True).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # A negative share of a negative score would turn the range around, so such positives have no hard negatives.
    ranges = near.where(F.col("positive_score") >= 0).groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(
        F.col("positive_id").alias("key"), (F.col("positive_score") * least_percent / 100).alias("low"),
        (F.col("positive_score") * most_percent / 100).alias("high"))).cast(WANTED).alias("wanted"))
    found = best_matches(buckets, anchors.join(ranges, "id"), negatives, False)
    return found.withColumnRenamed("key", "positive_id").join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
