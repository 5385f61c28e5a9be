"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.storage import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``component``, the smallest node that links reach from it.

    ``links`` has ``a`` and ``b``. Every round takes the smallest label among a
    node's neighbours and then the label of that label, so labels cross a
    component in a number of rounds that grows with the logarithm of its width
    in common cases. A hub's labels are combined before they are shuffled.
    """
    both = scratch.store(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("component"))
    while True:
        labels = scratch.store(labels)
        near = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select("node", F.least("component", "near").alias("lower"), "component")
        onward = labels.select(F.col("node").alias("lower"), F.col("component").alias("onward"))
        moved = scratch.store(lower.join(onward, "lower", "left").select("node", F.least("lower", "onward").alias("new"), "component"))
        labels = moved.select("node", F.col("new").alias("component"))
        if moved.where("new <> component").isEmpty():
            return labels
