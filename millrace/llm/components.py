"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import materialize


def _star(edges: DataFrame, outward: bool) -> DataFrame:
    """Hang each node's larger (``outward``) or smaller neighbours on its least one."""
    near = edges if outward else edges.where("a > b")
    least = near.groupBy("a").agg(F.min("b").alias("least"))
    linked = near.join(least.withColumn("least", F.least("a", "least")), "a")
    moved = (linked.where("b > a").select(F.col("b").alias("x"), F.col("least").alias("y")) if outward
             else linked.select(F.col("b").alias("x"), F.col("least").alias("y"))
             .unionByName(least.select(F.col("a").alias("x"), F.col("least").alias("y"))))
    return moved.where("x <> y").distinct()


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.col("x").alias("a"), F.col("y").alias("b")).union(links.select("y", "x"))


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``links`` (``x``, ``y``).

    A component is named by its least node.  Alternating stars shrink every
    component to one star around that node in a few rounds; each round is
    written, so no plan grows and nothing is collected.
    """
    links = materialize(links.where("x <> y").select("x", "y").distinct(), "links")
    mark = None
    while True:
        stars = _star(_both_ways(links), outward=True)
        links = materialize(_star(_both_ways(stars), outward=False), "links")
        found = links.agg(F.count("*"), F.sum(F.xxhash64("x", "y").cast("decimal(38,0)"))).first()
        if found == mark:
            break
        mark = found
    return (links.select(F.col("x").alias("node"), F.col("y").alias("component"))
            .union(links.select("y", "y")).distinct())
