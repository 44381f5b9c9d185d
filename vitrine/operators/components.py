"""Connected components of records linked through shared keys.

Records and keys form a bipartite graph.  Every record starts with its own id
as label; each round gives every key the smallest label of its records and
every record the smallest label of its keys, then shortcuts labels through
the label's own label.  Rounds repeat until no label changes.  All steps are
grouped minimums (partially aggregated before their shuffle) and joins;
each round is written as Parquet in the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import ensure_checkpoint_dir, materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(node)``, ``edges(node, key)`` -> ``(node, component)``, component = smallest node."""
    ensure_checkpoint_dir(nodes.sparkSession)
    edges = materialize(edges.select("node", "key").distinct(), "component-edges")
    labels = materialize(nodes.select("node").distinct().withColumn("label", F.col("node")), "component-labels")
    while True:
        key_label = edges.join(labels, "node").groupBy("key").agg(F.min("label").alias("kl"))
        via_keys = edges.join(key_label, "key").groupBy("node").agg(F.min("kl").alias("cand"))
        proposed = labels.join(via_keys, "node", "left").select(
            "node", F.least("label", F.coalesce("cand", "label")).alias("label"))
        hop = proposed.select(F.col("node").alias("label"), F.col("label").alias("label2"))
        shortcut = materialize(proposed.join(hop, "label", "left").select(
            "node", F.least("label", F.coalesce("label2", "label")).alias("label")), "component-labels")
        changed = shortcut.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")).limit(1).count()
        labels = shortcut
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
