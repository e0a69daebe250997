"""Connected components by repeated contraction, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import stage


def components(links: DataFrame) -> DataFrame:
    """One row (node, root) per node of ``links`` (a, b); nodes that connect share a root.

    Each step points every node at the neighbour, itself included, that comes
    first in a fresh pseudo-random order, then replaces links between nodes by
    links between the nodes pointed at. Links within one node vanish, so the
    graph shrinks by a constant factor a step, chains included. The pointers
    are followed backwards at the end. A node with very many links costs no
    more than its links: they are aggregated map-side.
    """
    links = stage(links.where("a <> b").distinct(), "links")
    steps: list[DataFrame] = []
    while not links.isEmpty():
        order = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(len(steps))), F.col(c).alias("node"))
        both = links.select("a", "b").unionAll(links.selectExpr("b", "a"))
        first = both.groupBy(F.col("a").alias("node")).agg(F.min(order("b")).alias("other"))
        pointers = stage(first.select(
            "node", F.least(order("node"), "other")["node"].alias("to")), "pointers")
        steps.append(pointers)
        links = stage(
            links.join(pointers.selectExpr("node a", "to left"), "a")
            .join(pointers.selectExpr("node b", "to right"), "b")
            .where("left <> right")
            .selectExpr("least(left, right) a", "greatest(left, right) b").distinct(), "links")
    if not steps:
        return links.selectExpr("a node", "b root")
    roots = steps.pop().selectExpr("node", "to root")
    while steps:
        further = roots.selectExpr("node to", "root")
        roots = stage(steps.pop().join(further, "to", "left").selectExpr(
            "node", "coalesce(root, to) root"), "roots")
    return roots
