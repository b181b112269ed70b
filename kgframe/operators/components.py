"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgframe.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the edges (``a``, ``b``, both long) with the smallest node of its component.

    Each round takes the smallest label among a node's neighbours and then the label of that label,
    so the rounds grow with the logarithm of the longest path.  Rounds are cut with checkpoint(), and
    ``node, component`` is returned.  An empty table of edges gives no rows.
    """
    checkpoint_root(edges.sparkSession)
    both = edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")) \
        .select("node", F.least("node", "low").alias("component")).checkpoint()
    while True:
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near")))
        nearer = labels.join(near, F.col("node") == F.col("a"), "left").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("node").alias("at"), F.col("component").alias("further"))
        moved = nearer.join(jump, F.col("component") == F.col("at"), "left").select(
            "node", "before", F.least("component", "further").alias("component")).checkpoint()
        labels = moved.select("node", "component")
        if moved.where("component != before").isEmpty():
            return labels
