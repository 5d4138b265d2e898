"""Graph algorithms over edge DataFrames: connected components and two-step reach."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kintrace.session import checkpoint_dir, reliable


def _both_ways(e: DataFrame, g: list[str]) -> DataFrame:
    return e.unionByName(e.select(*g, F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(e: DataFrame, g: list[str]) -> DataFrame:
    # Every strictly larger neighbour of u is linked to m(u), the least of u and its neighbours.
    m = e.groupBy(*g, "src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return (e.filter(F.col("dst") > F.col("src")).join(m, [*g, "src"])
            .select(*g, F.col("dst").alias("src"), F.col("m").alias("dst")))


def _small_star(e: DataFrame, g: list[str]) -> DataFrame:
    # u and each smaller neighbour of u are linked to the least of those neighbours.
    lower = e.filter(F.col("dst") < F.col("src"))
    m = lower.groupBy(*g, "src").agg(F.min("dst").alias("m"))
    spokes = lower.join(m, [*g, "src"]).select(*g, F.col("dst").alias("src"), F.col("m").alias("dst"))
    hubs = m.select(*g, "src", F.col("m").alias("dst"))
    return spokes.unionByName(hubs).filter(F.col("src") != F.col("dst"))


def _are_stars(e: DataFrame, g: list[str]) -> bool:
    # Every node is a centre (all neighbours larger) or a leaf (one neighbour, smaller).
    ends = e.groupBy(*g, "src").agg(F.min("dst").alias("lo"), F.max("dst").alias("hi"))
    return ends.filter((F.col("lo") < F.col("src")) & (F.col("hi") != F.col("lo"))).isEmpty()


def connected_components(edges: DataFrame, group: Sequence[str] = ("site",), u: str = "person_a",
                         v: str = "person_b") -> DataFrame:
    """Labels every node with the smallest node id of its connected component.

    Alternating large-star and small-star rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond", SoCC 2014) built from grouped minima and
    equi joins; the number of rounds grows with the logarithm of the node count,
    not with the diameter.  Each round's edge set is checkpointed to the shared
    checkpoint folder, so lineage stays short and a lost executor recomputes one
    round.  Rounds go on until every component is a star; only that test's outcome
    reaches the driver.  Graphs are
    separate per `group` value.  Returns (*group, node, label).
    """
    checkpoint_dir(edges.sparkSession)
    g = list(group)
    raw = edges.select(*g, F.col(u).alias("src"), F.col(v).alias("dst"))
    nodes = _both_ways(raw, g).select(*g, F.col("src").alias("node")).distinct()
    e = reliable(_both_ways(raw.filter(F.col("src") != F.col("dst")), g).distinct())
    while not _are_stars(e, g):
        e = reliable(_both_ways(_small_star(_both_ways(_large_star(e, g), g).distinct(), g), g).distinct())
    # The edges now form one star per component, centred on its smallest node.
    label = e.groupBy(*g, "src").agg(F.min("dst").alias("m")).withColumnRenamed("src", "node")
    return (nodes.join(label, [*g, "node"], "left")
            .select(*g, "node", F.least(F.coalesce(F.col("m"), F.col("node")), F.col("node")).alias("label")))


def two_step_reach(starts: DataFrame, edges: DataFrame, group: Sequence[str], start: str, u: str = "person_a",
                   v: str = "person_b") -> DataFrame:
    """(start, via, reached) for every walk start - via - reached over undirected edges.

    Both joins are equi joins on (group, node); duplicate edges are removed first
    so each (start, via, reached) appears once.
    """
    g = list(group)
    e = edges.select(*g, F.col(u).alias("a"), F.col(v).alias("b"))
    und = (e.unionByName(e.select(*g, F.col("b").alias("a"), F.col("a").alias("b")))
           .distinct())
    first = (starts.select(*g, F.col(start).alias("a")).distinct().join(und, [*g, "a"])
             .select(*g, F.col("a").alias("start"), F.col("b").alias("via")))
    second = und.select(*g, F.col("a").alias("via"), F.col("b").alias("reached"))
    return first.distinct().join(second, [*g, "via"])
