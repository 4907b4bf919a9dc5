"""Connected components of a graph that only exists as a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomwork.session import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b: integer ids) -> (node, component), the smallest id reachable.

    Alternates two steps until nothing changes: every node hands its larger neighbours,
    then its smaller ones, to the smallest node it knows. The rounds needed grow with the
    logarithm of the longest chain. Minimums are combined before each shuffle. Nodes
    without an edge to another node are not returned; nulls and loops are ignored.
    """
    links = stage(
        edges.where("a != b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
        .distinct(),
        "component-links",
    )
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select("node", F.col("low").alias("component")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        state = now
        both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.least(F.min("low"), F.first("node")).alias("least"))
        large = (
            both.join(least, "node")
            .where("low > node")
            .select(F.col("low").alias("node"), F.col("least").alias("low"))
            .distinct()
        )
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        links = stage(
            large.join(least, "node")
            .select(F.explode(F.array(
                F.struct("node", F.col("least").alias("low")),
                F.struct(F.col("low").alias("node"), F.col("least").alias("low")),
            )).alias("link"))
            .select("link.*")
            .where("node != low")
            .distinct(),
            "component-links",
        )
