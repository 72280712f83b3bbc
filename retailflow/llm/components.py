"""Connected components of an edge table, by passing the smallest label on until nothing changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node in ``edges`` (``a``, ``b``); a component's name is its smallest node.

    Each round takes the smallest label among a node's neighbours, then that label's own label, so
    long chains shrink by half. Rounds are written to shared storage, and only a count is collected.
    """
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                         .select("node", F.least("node", "near").alias("component")))
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("beyond"))
        moved = materialize(lower.join(jump, "next").select("node", "old", F.least("next", "beyond").alias("component")))
        labels = moved.select("node", "component")
        if moved.where("old <> component").isEmpty():
            return labels
