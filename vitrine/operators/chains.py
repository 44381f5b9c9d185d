"""Chain depth by pointer jumping.

Each node points to at most one parent; following parents always ends.  The
depth of a node is the number of steps to its root.  Every round replaces a
node's pointer by its pointer's pointer and adds up the steps, so the number
of rounds is logarithmic in the longest chain.  Each round is one join,
written as Parquet in the checkpoint folder to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import ensure_checkpoint_dir, materialize


def chain_depth(links: DataFrame, node: str = "node", parent: str = "parent", max_rounds: int = 64) -> DataFrame:
    """``(node, depth)`` for every node of ``links`` (``parent`` null at roots)."""
    ensure_checkpoint_dir(links.sparkSession)
    state = materialize(links.select(F.col(node).alias("n"), F.col(parent).alias("a"),
                                     F.when(F.col(parent).isNotNull(), 1).otherwise(0).alias("d")), "chain")
    for _ in range(max_rounds):
        if state.where(F.col("a").isNotNull()).limit(1).count() == 0:
            break
        hop = state.select(F.col("n").alias("a"), F.col("a").alias("a2"), F.col("d").alias("d2"))
        state = materialize(state.join(hop, "a", "left").select(
            "n", F.when(F.col("a").isNotNull(), F.col("a2")).alias("a"),
            (F.col("d") + F.coalesce(F.col("d2"), F.lit(0))).alias("d")), "chain")
    else:
        raise RuntimeError("chain depth did not converge; links contain a cycle")
    return state.select(F.col("n").alias(node), F.col("d").cast("int").alias("depth"))
