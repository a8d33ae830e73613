"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shared import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for all nodes of ``links`` (a, b).

    Each round gives every node the smallest label next to it and then the label
    of that label, so long chains shorten by half.  The labels are stored each
    round; a node appears once however many links it has.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
        least = labels.join(near.agg(F.min("component").alias("near")), "node").select(
            "node", "component", F.least("component", "near").alias("next")
        )
        least = stored(least, "labels")
        roots = least.select(F.col("node").alias("next"), F.col("next").alias("root"))
        if least.where("component <> next").isEmpty():
            return labels
        labels = stored(least.join(roots, "next").select("node", F.least("next", "root").alias("component")), "labels")
