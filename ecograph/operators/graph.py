"""Graph algorithms over the entity graph, as iterated DataFrame joins and aggregates.

Ranks and labels are checkpointed every few iterations to cut the lineage; hot
vertices are handled by the partial (map-side) aggregation of contributions.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def entity_edges(graph: DataFrame) -> DataFrame:
    """Directed subject -> object edges with multiplicity (events with both entities)."""
    e = graph.filter(F.col("subject_entity").isNotNull() & F.col("object_entity").isNotNull())
    return e.groupBy(F.col("subject_entity").alias("src"), F.col("object_entity").alias("dst")).agg(
        F.count(F.lit(1)).alias("w"))


def entity_vertices(graph: DataFrame) -> DataFrame:
    s = graph.select(F.col("subject_entity").alias("id"))
    o = graph.select(F.col("object_entity").alias("id"))
    return s.unionByName(o).filter(F.col("id").isNotNull()).distinct()


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-9,
             check_every: int = 5) -> DataFrame:
    """PageRank summing to 1; a vertex without out-edges spreads its rank over all vertices.

    Each iteration is one join and one partial aggregate over the previous ranks,
    which are checkpointed so the plan never grows. The rank held by vertices without
    out-edges is a scalar per iteration. Stops when the largest relative change over
    an iteration is below ``tol``.
    """
    n = vertices.count()
    if n == 0:
        return vertices.select(F.col("id"), F.lit(0.0).alias("pagerank"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("w_total"))
    norm_edges = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("w_total")).alias("p")).checkpoint()
    has_out = out_w.select(F.col("src").alias("id"), F.lit(True).alias("has_out"))
    base = vertices.join(has_out, "id", "left").select(
        "id", F.coalesce("has_out", F.lit(False)).alias("has_out")).checkpoint()
    ranks = base.withColumn("pr", F.lit(1.0 / n)).checkpoint()
    for it in itertools.count(1):
        dangling = ranks.filter(~F.col("has_out")).agg(F.coalesce(F.sum("pr"), F.lit(0.0))).first()[0]
        contrib = ranks.join(norm_edges, ranks.id == norm_edges.src).groupBy("dst").agg(
            F.sum(F.col("pr") * F.col("p")).alias("c"))
        nxt = base.join(contrib, base.id == contrib.dst, "left").select(
            "id", "has_out",
            (F.lit((1 - damping) / n) + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling / n)))
            .alias("pr")).checkpoint()
        if it % check_every == 0:
            change = nxt.alias("a").join(ranks.alias("b"), "id").agg(
                F.max(F.abs(F.col("a.pr") - F.col("b.pr")) / F.col("a.pr"))).first()[0]
            ranks = nxt
            if change is not None and change < tol:
                break
        else:
            ranks = nxt
    return ranks.select("id", F.col("pr").alias("pagerank"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Per vertex: the smallest vertex id of its undirected component, for ids of any type that can be ordered.

    Each round hangs the neighbours of every vertex on its smallest neighbour, first the larger ones and then the
    smaller ones, until every component is a star around its smallest vertex. Distances shrink by half or more, so
    long chains take few rounds. Edges are checkpointed each round. A vertex with very many neighbours is only ever
    aggregated by minimum or joined, both of which Spark can split.
    """
    links = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct().checkpoint()
    state = None
    while True:
        seen = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if seen == state:
            break
        state = seen
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = large.checkpoint()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = small.unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
    return vertices.select("id").distinct().join(links.select(F.col("u").alias("id"), "v"), "id", "left").select(
        "id", F.coalesce("v", "id").alias("label"))
