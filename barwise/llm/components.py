"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.tables import kept


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node it can reach.

    Each round takes the smallest label among a node's neighbours and then follows
    that label to the label of the node it names, so chains shrink by half or more
    per round. Labels live on shared storage between rounds; nothing is collected but
    the number of changes. Returns ``node, component``; an empty edge table gives an
    empty result, and edges with a null end are ignored.
    """
    edges = edges.dropna(subset=["a", "b"])
    both = kept(
        edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))),
        "component-edges")
    labels = kept(
        both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")),
        "component-labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("nearest")))
        lowered = labels.join(near, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "nearest").alias("via"))
        followed = labels.select(F.col("node").alias("via"), F.col("component").alias("beyond"))
        step = kept(
            lowered.join(followed, "via").select(
                "node", "before", F.least("via", "beyond").alias("component")),
            "component-labels")
        labels = step.select("node", "component")
        if step.filter("before <> component").isEmpty():
            return labels
