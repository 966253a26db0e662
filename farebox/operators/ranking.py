"""Ranking, previous-value and top-k helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nth_by_rank(df: DataFrame, keys: list[str], order: list[Column], n: int) -> DataFrame:
    """Rows ranked exactly ``n`` in their group; ties share a rank and the next
    rank is skipped, so a tie for first leaves no row ranked 2."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.rank().over(w)).filter(F.col("_rank") == n).drop("_rank")


def lag_previous(df: DataFrame, value: str, keys: list[str], order: str, name: str) -> DataFrame:
    """Adds ``name``: ``value`` of the previous row present in the group."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn(name, F.lag(value).over(w))


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows by a total order; Spark keeps a k-row heap per task."""
    return df.orderBy(*order).limit(k)
