"""Connected components of an undirected graph with alternating large-star / small-star rounds.

Each round is two aggregations and two joins, with no per-node collection of neighbours, and the
number of rounds grows with the logarithm of the component size, not its diameter. Lineage is cut
in the checkpoint folder every round. Labels are the smallest node of each component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.session import cut_lineage


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).where(
        F.col("u") != F.col("v")).distinct()


def _large_star(d: DataFrame) -> DataFrame:
    m = d.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("u", "mv").alias("m"))
    out = d.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _both_ways(out)


def _small_star(d: DataFrame) -> DataFrame:
    lower = d.where(F.col("v") < F.col("u"))
    m = lower.groupBy("u").agg(F.min("v").alias("m"))
    spokes = lower.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    hub = m.select("u", F.col("m").alias("v"))
    return _both_ways(spokes.unionByName(hub))


def _labels(d: DataFrame) -> DataFrame:
    """Each node's label: the smallest of itself and its neighbours."""
    return d.groupBy("u").agg(F.min("v").alias("mv")).select(F.col("u").alias("id"), F.least("u", "mv").alias("m"))


def _settled(d: DataFrame, labels: DataFrame) -> bool:
    """True when every edge joins two nodes with the same label.

    Labels are then constant on each component, and the component's smallest node labels itself,
    so every label is its component's smallest node: the result is exact, not a heuristic stop.
    """
    lu = labels.select(F.col("id").alias("u"), F.col("m").alias("mu"))
    lv = labels.select(F.col("id").alias("v"), F.col("m").alias("mv"))
    return d.join(lu, "u").join(lv, "v").where(F.col("mu") != F.col("mv")).isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(id)``, ``edges(src, dst)`` -> ``(id, component)`` with the smallest id of each component."""
    d = cut_lineage(_both_ways(edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))))
    while True:
        labels = _labels(d)
        if _settled(d, labels):
            break
        d = cut_lineage(_small_star(cut_lineage(_large_star(d))))
    return nodes.select("id").join(labels, "id", "left").select(
        "id", F.coalesce("m", "id").alias("component"))
