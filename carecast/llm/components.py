"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecast.llm.common import cut


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node reachable.

    Each round gives a node the smallest label among its neighbours, then the label of
    that label, so labels travel twice as far every round. Rounds are minima over joins,
    which Spark combines before the shuffle and splits where one node has most links, and
    each round is written to the checkpoint folder. Only a count reaches the driver.
    """
    both = links.select("a", "b").where("a <> b")
    both = cut(both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = cut(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        seen = labels.select(F.col("node").alias("b"), F.col("component").alias("near"))
        lowest = both.join(seen, "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        spread = labels.join(lowest, "node").select("node", "component", F.least("component", "near").alias("next"))
        roots = labels.select(F.col("node").alias("next"), F.col("component").alias("root"))
        spread = cut(spread.join(roots, "next").select("node", "component", F.least("next", "root").alias("next")))
        settled = spread.where("next <> component").isEmpty()
        labels = spread.select("node", F.col("next").alias("component"))
        if settled:
            return labels
