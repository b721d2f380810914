"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytune.session import materialize

FOREST_NODES = 500_000


def _forests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace the links of one task by as few that connect the same nodes: each node to its lowest."""
    above: dict[int, int] = {}

    def lowest(node: int) -> int:
        root = node
        while (up := above.get(root, root)) != root:
            root = up
        while node != root:
            above[node], node = root, above.get(node, node)
        return root

    def links() -> pd.DataFrame:
        pairs = [(node, lowest(node)) for node in list(above)]
        return pd.DataFrame(pairs, columns=["node", "low"], dtype="int64")

    for batch in batches:
        for a, b in zip(batch["node"].tolist(), batch["low"].tolist(), strict=True):
            a, b = lowest(a), lowest(b)
            if a != b:
                above[max(a, b)] = min(a, b)
        if len(above) > FOREST_NODES:  # bounds memory; the parts are joined up later
            yield links()
            above.clear()
    yield links()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``, two long columns without nulls.

    ``component`` is the lowest node that can be reached.  Each task first
    thins its links to a forest.  Then every node in turn hands its higher
    neighbours and its lower neighbours to the lowest of them, until each
    node is linked to its component's lowest node alone.  The tables of each
    step are written to the shared work folder: lost executors cost no more
    than the running step, and joins see plain tables that Spark can split at
    nodes with very many links.
    """
    a, b = links.columns
    ordered = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
    now = materialize(spark, ordered.mapInPandas(_forests, "node long, low long"), "links")
    before = None
    while True:
        both = now.unionByName(now.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = materialize(spark, both.groupBy("node").agg(F.least("node", F.min("low")).alias("first")), "lowest")
        up = materialize(spark, both.where("low > node").join(lowest, "node")
                         .select(F.col("low").alias("node"), F.col("first").alias("low")).distinct(), "links")
        lowest = materialize(spark, up.groupBy("node").agg(F.min("low").alias("first")), "lowest")
        down = (up.join(lowest, "node").where("low > first")
                .select(F.col("low").alias("node"), F.col("first").alias("low")))
        now = materialize(spark, lowest.withColumnRenamed("first", "low").unionByName(down).distinct(), "links")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = now.select(F.col("low").alias("node")).distinct()
    return (now.select("node", F.col("low").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))
