"""Connected components of a graph of any size, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node of ``links(a, b)``.

    Each round hangs the neighbours of a node below the smallest of them, until
    every component is a star.  Minima are combined before the shuffle and each
    round is written to the checkpoint folder, so no task holds a component and
    lost executors cost one round.
    """
    edges = _written(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    before = None
    while (now := _signature(edges)) != before:
        before = now
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
                 .union(least.select("u", F.col("m").alias("v"))))
        edges = _written(small)
    roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.union(roots.select(F.col("root").alias("node"), "root")).distinct()


def _written(edges: DataFrame) -> DataFrame:
    return edges.distinct().checkpoint()


def _signature(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)
