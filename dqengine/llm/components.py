"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqengine.plans.common import write_and_read


def components(links: DataFrame, path: str) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by one of its nodes.

    Each round merges every node into its smallest neighbour (or stays) and keeps only links between
    different merged nodes, so the graph shrinks by a constant factor a round. Smallest neighbours come
    from pre-aggregated groups and the rest is equi-joins on stored tables, which adaptive execution
    splits where one node has very many links. Links to oneself only name a node. Nodes should be hashes:
    ordered names could form long chains that merge slowly. Tables of the rounds are written below `path`.
    """
    links = write_and_read(links.select("a", "b").distinct(), f"{path}/links0")
    labels = None
    turn = 0
    while True:
        turn += 1
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = write_and_read(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("parent")),
                                f"{path}/parents{turn}")
        if labels is None:
            labels = parent.withColumnRenamed("parent", "component")
        else:
            merged = parent.select(F.col("node").alias("component"), "parent")
            labels = labels.join(merged, "component", "left").select(
                "node", F.coalesce("parent", "component").alias("component"))
        labels = write_and_read(labels, f"{path}/labels{turn}")
        left = parent.select(F.col("node").alias("a"), F.col("parent").alias("a2"))
        right = parent.select(F.col("node").alias("b"), F.col("parent").alias("b2"))
        links = write_and_read(links.where("a <> b").join(left, "a").join(right, "b").where("a2 <> b2")
                               .select(F.col("a2").alias("a"), F.col("b2").alias("b")).distinct(), f"{path}/links{turn}")
        if links.isEmpty():
            return labels
