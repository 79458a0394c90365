"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hidromet.session import Scratch


def connected(edges: DataFrame, work: Scratch) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for edges ``a``, ``b``.

    Every round each node takes the smallest label among its neighbours and then
    the label of that label, so long chains shorten by half.  The result reads a
    table in ``work``.
    """
    both = work.saved(edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a != b").distinct())
    labels = work.saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component")))
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("low"))
        lower = labels.join(near, F.col("node") == F.col("a")).select("node", F.col("component").alias("old"), F.least("component", "low").alias("component"))
        parents = lower.select(F.col("node").alias("component"), F.col("component").alias("next"))
        lower = work.saved(lower.join(parents, "component", "left").select("node", "old", F.least("component", "next").alias("component")))
        labels = lower.select("node", "component")
        if lower.where("component != old").isEmpty():
            return labels
