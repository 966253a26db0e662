"""Keep one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dedup_first(df: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """One whole row per ``keys``: the first by ``order`` (default: every other
    column, NULLs last), so the survivor is deterministic.

    ``row_number() == 1`` lets Spark put a partial per-group limit before the
    shuffle, so a key holding a large share of rows sends one row per map
    task, not all of its rows, to a single reducer.
    """
    order = order if order is not None else [c for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
