"""Connected components of an undirected graph given as an edge DataFrame.

Min-label propagation with pointer jumping: every node starts with the smallest id
among itself and its neighbours; each round a node takes the smallest label of its
neighbours and then the label of its label. Rounds stop when no label changes. Each
round's labels are checkpointed to the shared checkpoint folder, which cuts the
lineage and lets a lost executor recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.config import checkpoint_root


def star_edges(memberships: DataFrame, group_col: str, node_col: str) -> DataFrame:
    """Link every member of a group to the group's smallest member (no all-pairs expansion)."""
    distinct = memberships.select(group_col, node_col).distinct()
    hubs = distinct.groupBy(group_col).agg(F.min(node_col).alias("_hub"))
    return (distinct.join(hubs, group_col)
            .where(F.col(node_col) != F.col("_hub"))
            .select(F.col(node_col).alias("a"), F.col("_hub").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges(a, b)`` → ``(node, component)`` with ``component`` the smallest node id in it.

    Labels only ever fall, so the rounds end; jumping keeps them few even for long chains.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    both = (edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
            .where(F.col("a") != F.col("b")).distinct().checkpoint())
    labels = (both.groupBy("a").agg(F.min("b").alias("m"))
              .select(F.col("a").alias("node"), F.least("a", "m").alias("label")).checkpoint())
    changed = True
    while changed:
        neighbour_min = (both.join(labels, both["b"] == labels["node"])
                         .groupBy(both["a"]).agg(F.min("label").alias("cand")))
        step = (labels.join(neighbour_min, labels["node"] == neighbour_min["a"], "left")
                .select("node", F.least("label", "cand").alias("label")))
        parent = step.select(F.col("node").alias("p_node"), F.col("label").alias("p_label"))
        jumped = (step.join(parent, step["label"] == parent["p_node"], "left")
                  .select("node", F.least("label", "p_label").alias("label"))).checkpoint()
        changed = not jumped.join(labels.withColumnRenamed("label", "old"), "node").where("label != old").isEmpty()
        labels = jumped
    return labels.select("node", F.col("label").alias("component"))
