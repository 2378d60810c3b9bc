"""Connected components of a large undirected graph as rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.plans.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: ``node``, ``component``.

    ``links`` has the long columns ``a`` and ``b``; repeated links, links in both
    directions and links of a node with itself are allowed. Nodes without a link
    don't appear. Each round gives every node the smallest label among its
    neighbours and then the label of that label, which halves chains, and is
    written to the shared checkpoint folder. The rounds end when no label changes.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = materialize(both.where("a is not null and b is not null").distinct(), "component_links")
    labels = materialize(edges.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")), "component_labels")
    while True:
        lowest = (
            edges.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        hooked = materialize(
            labels.join(lowest, "node").select("node", "component", F.least("component", "near").alias("next")), "component_hooks"
        )
        ahead = hooked.select(F.col("node").alias("next"), F.col("next").alias("beyond"))
        moved = materialize(
            hooked.join(ahead, "next").select("node", F.least("next", "beyond").alias("component"), F.col("component").alias("before")),
            "component_labels",
        )
        labels = moved.select("node", "component")
        if moved.where("component <> before").isEmpty():
            return labels
