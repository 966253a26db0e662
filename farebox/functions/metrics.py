"""Numeric helpers for marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def growth_ratio(current, previous) -> Column:
    """(current - previous) / previous as a double; 0 without a base."""
    cur = F.col(current) if isinstance(current, str) else current
    prev = F.col(previous) if isinstance(previous, str) else previous
    return (F.when(prev.isNull() | (prev == 0), F.lit(0.0))
            .otherwise((cur.cast("double") - prev.cast("double")) / prev.cast("double")))
