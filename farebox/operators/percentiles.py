"""Exact, linearly interpolated percentiles.

For n sorted values, percentile p is the value at 1-based position 1 + p(n - 1),
interpolated between its neighbours.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.workspace import Workspace


def exact_percentiles(value, ps: list[float]) -> Column:
    """Array of exact continuous percentiles of ``value`` (NULLs ignored).

    Spark aggregates a map of value counts per group, merged map-side, so repeated
    values cost nothing and a hot group is combined before the shuffle.  All distinct
    values of a group meet in one task; ``ranked_percentiles`` is for values like
    exact measurements, of which there are too many for that.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.percentile(v.cast("double"), [float(p) for p in ps])


def _join(left: DataFrame, right: DataFrame, names: list[str], how: str = "inner", also: Column | None = None) -> DataFrame:
    """Rows with equal ``names``, NULL equal to NULL, for which ``also`` holds."""
    renamed = right.withColumnsRenamed({n: f"_of_{n}" for n in names})
    same = [F.col(n).eqNullSafe(F.col(f"_of_{n}")) for n in names]
    return left.join(renamed, same if also is None else [*same, also], how).drop(*[f"_of_{n}" for n in names])


def _by_magnitude(value: Column, low: Column, high: Column) -> Column:
    """About 180 parts for each doubling, whatever the range."""
    return F.signum(value) * F.floor(F.log1p(F.abs(value)) * 256)


def _evenly(value: Column, low: Column, high: Column) -> Column:
    """65,536 equal parts of the range."""
    return F.when(high > low, F.floor((value - low) / (high - low) * 65536)).otherwise(F.lit(0))


def ranked_percentiles(df: DataFrame, keys: list[str], value: str, ps: list[str], ws: Workspace) -> DataFrame:
    """Exact percentiles of each group, found by rank without gathering its values.

    Values are counted by ranges of rising size; a percentile's rank tells in which range
    it lies, and only that range's values are counted again, by finer ranges and at last
    one by one.  So a task sees a count for each range, however many values a group has.

    ``ps`` are decimals as text, like "0.97".  Returns ``keys``, ``percentiles`` and
    ``neighbours``: the value at or next below each percentile's position, for
    comparisons that no rounding may upset.  A value of the group is greater than a
    percentile exactly if it is greater than that neighbour.  NULL and NaN are left
    out, and NULL keys are a group like any other.  Reads ``df`` four times; write it
    to a table first if it is costly.  The small tables in between go below ``ws``, so
    that Spark knows their size and broadcasts them only when they are small.
    """
    v = F.col(value).cast("double")
    values = df.select(*keys, v.alias("_value")).filter(F.col("_value").isNotNull() & ~F.isnan("_value"))
    totals = values.groupBy(*keys).agg(F.count("*").alias("_n"), F.min("_value").alias("_low"), F.max("_value").alias("_high"))
    # Exact decimals: 0.97 * 300 is 291, which doubles miss.
    places = [(F.col("_n") - 1).cast("decimal(20,0)") * F.lit(Decimal(p)) for p in ps]
    ranks = [r for place in places for r in (F.floor(place).cast("long"), F.ceil(place).cast("long"))]
    wanted = totals.select(*keys, "_n", "_low", "_high", F.posexplode(F.array(*ranks)).alias("_slot", "_rank"))

    for step, part in enumerate([_by_magnitude, _evenly, lambda value, low, high: value]):
        path = ws.path(f"ranks-{step}")
        wanted.write.parquet(path)
        wanted = df.sparkSession.read.parquet(path)
        ranges = wanted.select(*keys, "_low", "_high").distinct()
        inside = _join(values, ranges, keys, also=F.col("_value").between(F.col("_low"), F.col("_high")))
        counts = (inside.groupBy(*keys, "_low", "_high", part(F.col("_value"), F.col("_low"), F.col("_high")).alias("_part"))
                  .agg(F.count("*").alias("_count"), F.min("_value").alias("_least"), F.max("_value").alias("_most")))
        earlier = Window.partitionBy(*keys, "_low", "_high").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.withColumn("_before", F.coalesce(F.sum("_count").over(earlier), F.lit(0)))
        left = F.col("_rank") - F.col("_before")
        wanted = (_join(wanted, counts, [*keys, "_low", "_high"], also=(left >= 0) & (left < F.col("_count")))
                  .select(*keys, "_n", "_slot", left.alias("_rank"), F.col("_least").alias("_low"), F.col("_most").alias("_high")))

    found = wanted.groupBy(*keys, "_n").agg(F.map_from_entries(F.collect_list(F.struct("_slot", "_low"))).alias("_at"))
    lower = [F.col("_at")[2 * i] for i in range(len(ps))]
    weight = [(place - F.floor(place)).cast("double") for place in places]
    # Equal neighbours give their own value, without a rounding error.
    between = [low + (F.col("_at")[2 * i + 1] - low) * w for i, (low, w) in enumerate(zip(lower, weight))]
    return found.select(*keys, F.array(*between).alias("percentiles"), F.array(*lower).alias("neighbours"))


def with_percentiles(df: DataFrame, keys: list[str], value: str, ps: dict[str, str], ws: Workspace) -> DataFrame:
    """Every row of ``df`` beside its group's percentiles: a column for each name in ``ps``.

    ``above_<name>`` tells whether the row's value is greater than that percentile."""
    found = ranked_percentiles(df, keys, value, list(ps.values()), ws)
    columns = [F.col("percentiles")[i].alias(name) for i, name in enumerate(ps)]
    above = [(F.col(value) > F.col("neighbours")[i]).alias(f"above_{name}") for i, name in enumerate(ps)]
    return _join(df, found, keys, "left").select(*df.columns, *columns, *above)
