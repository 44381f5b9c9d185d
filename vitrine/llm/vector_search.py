"""Nearest vectors by counting collisions on single random projections.

Every block of vectors is projected on random directions and each projection is kept as a sorted array.  A query
looks at the window around its own projection in all arrays; windows widen step by step, each vector being counted as
it enters, until enough vectors lie in most of them.  Only those vectors are compared with the query exactly.  The
directions come from random rotations: right angles between them tell more than independent directions would.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import materialize

PROJECTIONS = 128
# Share of the windows a vector must lie in, and the share of a block that is verified before a query stops.
THRESHOLD = 0.8
VERIFIED = 0.05
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 4096
SEED = 11


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def random_directions(dimensions: int) -> np.ndarray:
    """Unit vectors as columns, at right angles within every ``dimensions`` of them."""
    rng = np.random.default_rng(SEED)
    rotations = [np.linalg.qr(rng.normal(size=(dimensions, min(dimensions, PROJECTIONS))))[0]
                 for _ in range(-(-PROJECTIONS // dimensions))]
    return np.concatenate(rotations, axis=1)[:, :PROJECTIONS]


class SortedProjections:
    """The sorted projection arrays of one block."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.scale = np.abs(vectors).max()  # keeps sums of very large components finite
        self.directions = random_directions(vectors.shape[1])
        values = vectors / self.scale @ self.directions
        self.order = np.argsort(values, axis=0, kind="stable").T.copy()
        self.values = np.sort(values, axis=0).T.copy()
        self.width = max(float(values.std(axis=0).mean()) / 4, 1e-12)

    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """Enough rows that share at least the threshold number of windows with the query, those with most windows."""
        n = len(self.vectors)
        with np.errstate(over="ignore", invalid="ignore"):
            at = query / self.scale @ self.directions
        if not np.isfinite(at).all():  # too far from the whole block to have a place in its arrays
            return np.arange(n)
        enough, width = min(n, k + int(VERIFIED * n)), self.width
        counts = np.zeros(n, np.int64)
        low = high = [int(np.searchsorted(values, x)) for values, x in zip(self.values, at)]
        while True:
            wider = [np.searchsorted(values, (x - width, x + width)).tolist() for values, x in zip(self.values, at)]
            for order, a, b, (first, stop) in zip(self.order, low, high, wider):
                counts[order[first:a]] += 1
                counts[order[b:stop]] += 1
            low, high = zip(*wider)
            if np.count_nonzero(counts >= THRESHOLD * PROJECTIONS) >= enough:
                # The last step may let in far more than enough; the threshold then rises.
                return np.flatnonzero(counts >= np.partition(counts, n - enough)[n - enough])
            width *= 1.5

    def nearest(self, query: np.ndarray, query_id: int, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        found = self.candidates(query, k + 1)
        found = found[ids[found] != query_id]
        distance = np.sqrt(((self.vectors[found] - query) ** 2).sum(axis=1))
        best = np.lexsort((ids[found], distance))[:k]
        return ids[found[best]], distance[best]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors found for every query, by Euclidean distance.

    Both tables hold the id and vector columns.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``,
    the exact distance; ties go to the smaller id.  Unusable vectors (see ``usable``) neither ask nor answer, and
    only vectors of equal length are compared.  A query row that occurs several times is answered once; rows that share
    an id but not the vector are answered one by one.  Every block of vectors meets every block of queries, so no task
    holds more than one of each.
    """
    def prepared(df: DataFrame) -> DataFrame:
        return materialize(df.where(usable(F.col(vector_column))).select(
            F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v")), "vectors")

    rows, asked = prepared(vectors), prepared(queries.dropDuplicates([id_column, vector_column]))
    blocks = max(1, -(-rows.count() // BLOCK_VECTORS))
    query_blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    deal = lambda salt, n: F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.select("id", "v", F.size("v").alias("d"), deal(1, blocks).alias("b"), every(query_blocks).alias("q"))
    right = asked.select("id", "v", F.xxhash64("v").alias("query"), F.size("v").alias("d"), every(blocks).alias("b"), deal(2, query_blocks).alias("q"))

    def search(block: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(block) and len(wanted):
            index, ids = SortedProjections(np.stack(block["v"].to_numpy())), block["id"].to_numpy()
            for query_id, query, v in zip(wanted["id"], wanted["query"], wanted["v"]):
                found, distance = index.nearest(np.asarray(v), query_id, ids, k)
                out.append(pd.DataFrame({"query_id": query_id, "query": query, "vec_id": found, "score": distance}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "query": [], "vec_id": [], "score": []}).astype(
            {"query_id": "int64", "query": "int64", "vec_id": "int64", "score": "float64"})

    found = left.groupBy("d", "b", "q").cogroup(right.groupBy("d", "b", "q")).applyInPandas(
        search, "query_id long, query long, vec_id long, score double")
    nearest = Window.partitionBy("query_id", "query").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
