"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buffercast.llm.shared import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of `edges` (a, b: long), smallest node as name.

    Alternates two star steps until nothing changes: every node hangs its larger
    neighbours, then its smaller ones, under the smallest of them. The minimum of a
    node's neighbours is an aggregate that combines before the shuffle, and it meets
    the edges again in a join, so a node with very many neighbours is never one task's
    work. Edges with a null end and loops are ignored; an empty table gives no rows.
    """
    edges = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct())
    edges, seen = cut_lineage(edges), None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == seen or not found[0]:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
                                 .distinct()))
        seen = found
        edges = cut_lineage(_small_star(_large_star(edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.withColumnRenamed("m", "b")).distinct()
