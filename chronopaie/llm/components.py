"""Connected components of a link table, without gathering any group.

Every node that is linked to a smaller node points to the smallest one. The
pointers lead to smaller ids only, so they form trees; jumping along them
finds the roots, trees shrink to their roots, and the links left between
different roots go through the same steps until there are none. A hub with
very many links costs a ``min`` and splittable joins, never a collected list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronopaie.llm.storage import Workspace


def _roots(parents: DataFrame, work: Workspace) -> DataFrame:
    """Follow pointers ``(node, root)`` until each names the end of its chain."""
    while True:
        further = parents.select(F.col("node").alias("root"), F.col("root").alias("next"))
        jumped = work.written(parents.join(further, "root", "left").select(
            "node", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        parents = jumped.select("node", "root")
        if jumped.filter("moved").isEmpty():
            return parents


def _renamed(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` by their roots."""
    names = roots.select(F.col("node").alias(column), F.col("root").alias("_root"))
    return df.join(names, column, "left").withColumn(column, F.coalesce("_root", column)).drop("_root")


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has integer columns ``a`` and ``b``; the order of a pair,
    repeated pairs and links of a node to itself don't matter. Returns
    ``(node, root)`` for every node that is not its own root; no links give
    no rows.
    """
    links = work.written(links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    labels = None
    while not links.isEmpty():
        roots = _roots(work.written(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")),
                                    "parents"), work)
        labels = roots if labels is None else work.written(_renamed(labels, "root", roots).unionByName(roots), "labels")
        links = _renamed(_renamed(links, "a", roots), "b", roots).filter("a <> b")
        links = work.written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                             "links")
    return labels if labels is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))
