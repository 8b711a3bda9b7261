"""Connected components of an edge table, by label spreading with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborlake.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of ``edges`` (a, b); the label is the component's least node.

    Each round a node takes the least label around it and then the label of
    that label, so chains need rounds in the logarithm of their length.  Every
    round is stored in the shared folder.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                    .select("node", F.least("node", "near").alias("label")), "labels")
    while True:
        around = (both.join(labels, both.b == labels.node).groupBy("a")
                  .agg(F.min("label").alias("near")))
        step = (labels.join(around, labels.node == around.a)
                .select("node", F.col("label").alias("old"), F.least("label", "near").alias("label")))
        hop = labels.select(F.col("node").alias("via"), F.col("label").alias("beyond"))
        step = stored(step.join(hop, step.label == hop.via)
                      .select("node", "old", F.least("label", "beyond").alias("label")), "labels")
        labels = step.select("node", "label")
        if step.where(F.col("label") != F.col("old")).isEmpty():
            return labels
