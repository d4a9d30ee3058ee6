"""Distributed union-find in built-in functions only.

See Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components" (2019).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.llm.frames import StageFn, broadcast_if_small

# How many levels a link climbs in one pass.
_POINTER_JUMPS = 3


def union_find(links: DataFrame, stage: StageFn) -> DataFrame:
    """For links (one, other) between different nodes: each ``node`` and its set's least ``root``.

    Roots get no row. In each pass every node hooks under its least neighbour, its parent. A link
    to the parent then skips several ancestors, which compresses every path, and any other link
    moves up at both ends to unite their ancestors. A set is never gathered in one place.
    """
    links = _orient_links(links)
    while True:
        parents = broadcast_if_small(
            links.groupBy("node").agg(F.min("root").alias("parent"))
        )
        moved = links.join(parents, "node").selectExpr(
            "*", "parent AS one", "root AS other"
        )
        for end in ("one", "other") * _POINTER_JUMPS:
            above = moved.join(parents.toDF(end, "above"), end, "left")
            moved = above.withColumn(end, F.coalesce("above", end)).drop("above")
        moved = moved.selectExpr(
            "if(root = parent, node, one) AS one",
            "other",
            "root = parent AND other = root AS settled",
        )
        moved = stage(moved.filter("one != other").distinct())
        links = _orient_links(moved)
        if not moved.filter("NOT settled").count():
            return links


def _orient_links(links: DataFrame) -> DataFrame:
    ends = "one", "other"
    return links.select(F.greatest(*ends).alias("node"), F.least(*ends).alias("root"))
