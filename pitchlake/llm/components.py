"""Connected components of a graph of links, without bringing it to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, label) for the nodes of ``links`` (a, b); the label is the smallest node of the component.

    In each round a node takes the smallest label around it, then the label of that label,
    so the number of rounds grows with the logarithm of a component's diameter. Rounds are
    cut off from each other by checkpoints.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")).checkpoint()
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        own = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("next"))
        up = labels.select(F.col("node").alias("next"), F.col("label").alias("top"))
        new = own.join(up, "next").select("node", F.least("next", "top").alias("label"), (F.least("next", "top") < F.col("label")).alias("moved")).checkpoint()
        labels = new.select("node", "label")
        if new.filter("moved").isEmpty():
            return labels
