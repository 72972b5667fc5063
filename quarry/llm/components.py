"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import staged


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable vertex of every vertex in ``edges`` (columns ``a``, ``b``).

    Each round all vertices of one label move together to the smallest label
    next to any of them, and on to where that label moves, so long paths
    shrink by merging instead of being walked.  Returns ``id`` and ``component``.
    """
    both = staged(edges.select("a", "b").union(edges.select("b", "a")).filter("a <> b").distinct(), "edges")
    labels = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("m")).select(
        "id", F.least("id", "m").alias("component"))
    labels = staged(labels, "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["id"]).groupBy(F.col("a").alias("near_id"))
                .agg(F.min("component").alias("least")))
        seen = labels.join(near, labels["id"] == near["near_id"])
        hooks = staged(seen.groupBy(F.col("component").alias("old")).agg(
            F.min(F.least("component", "least")).alias("root")), "hooks")
        jump = hooks.select(F.col("old").alias("root"), F.col("root").alias("next"))
        moved = staged(labels.join(hooks, labels["component"] == hooks["old"]).join(jump, "root").select(
            "id", "old", F.col("next").alias("component")), "labels")
        labels = moved.select("id", "component")
        if moved.filter("component <> old").isEmpty():
            return labels
