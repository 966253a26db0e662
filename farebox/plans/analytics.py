"""Analytical questions over the raw trip tables.

Each question is one declarative plan: filters reach the Parquet scan as
pushed predicates, aggregation is partial before any shuffle, zones are
joined only after trips are reduced to one row per zone id, and top-k
answers keep a k-row heap per task instead of sorting everything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import duration_hours, local_date, safe_int
from farebox.operators.percentiles import exact_percentiles
from farebox.operators.ranking import top_k
from farebox.sources.tables import Inputs


def _day(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def _midnight(d) -> F.Column:
    return F.lit(dt.datetime.combine(_day(d), dt.time())).cast("timestamp_ntz")


def on_day(c: str, day) -> F.Column:
    """Times on one calendar day, as a range the scan can use."""
    d = _day(day)
    return (F.col(c) >= _midnight(d)) & (F.col(c) < _midnight(d + dt.timedelta(days=1)))


# ---------------------------------------------------------------- counting

def distance_bands(green: DataFrame, start="2019-10-01", end="2019-11-01") -> DataFrame:
    """Trips with pickup and drop-off in [start, end), counted in five distance
    bands; a boundary distance falls in the lower band, NULL in none."""
    lo, hi = _midnight(start), _midnight(end)
    t = green.filter((F.col("lpep_pickup_datetime") >= lo) & (F.col("lpep_pickup_datetime") < hi)
                     & (F.col("lpep_dropoff_datetime") >= lo) & (F.col("lpep_dropoff_datetime") < hi))
    d = F.col("trip_distance")
    bands = [("up to 1", d <= 1), ("1 to 3", (d > 1) & (d <= 3)), ("3 to 7", (d > 3) & (d <= 7)),
             ("7 to 10", (d > 7) & (d <= 10)), ("over 10", d > 10)]
    counts = t.agg(*[F.count_if(cond).alias(f"b{i}") for i, (_, cond) in enumerate(bands)])
    pairs = ", ".join(f"'{name}', b{i}" for i, (name, _) in enumerate(bands))
    return counts.selectExpr(f"stack({len(bands)}, {pairs}) as (band, trips)")


def zero_fare_count(yellow: DataFrame) -> DataFrame:
    """Trips whose fare is exactly 0."""
    return yellow.filter(F.col("fare_amount") == 0).agg(F.count(F.lit(1)).alias("zero_fare_trips"))


def distinct_pickup_locations(yellow: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL pickup ids, compared as text."""
    return yellow.agg(F.count_distinct("PULocationID").alias("distinct_pickup_locations"))


def count_trips(trips: DataFrame, column: str = "PULocationID") -> DataFrame:
    """Rows, repeats included, and the non-NULL values of ``column``."""
    return trips.agg(F.count(F.lit(1)).alias("trips"), F.count(column).alias("non_null"))


def trips_on_local_day(yellow: DataFrame, day="2020-10-15", zone: str | None = None) -> DataFrame:
    """Trips starting on ``day``; with ``zone``, the pickup is read as UTC and
    its date taken in that zone.  A one-day margin on the raw column lets the
    scan skip row groups before the exact test."""
    d = _day(day)
    c = "tpep_pickup_datetime"
    if zone:
        margin = (F.col(c) >= _midnight(d - dt.timedelta(days=1))) & \
                 (F.col(c) < _midnight(d + dt.timedelta(days=2)))
        cond = margin & (local_date(c, zone) == F.lit(d))
    else:
        cond = on_day(c, d)
    return yellow.filter(cond).agg(F.count(F.lit(1)).alias("trips"))


def vendors_in_dropoff_range(trips: DataFrame, lo="2020-03-01", hi="2020-03-15",
                             partition_column: str | None = None) -> DataFrame:
    """Distinct vendors with a drop-off between ``lo`` and ``hi`` at midnight,
    both ends included.  On a copy partitioned by drop-off date, name the
    partition column so that only the partitions lo..hi are listed and read."""
    c = F.col("tpep_dropoff_datetime")
    cond = (c >= _midnight(lo)) & (c <= _midnight(hi))
    if partition_column:
        p = F.col(partition_column)
        cond = (p >= F.lit(_day(lo))) & (p <= F.lit(_day(hi))) & cond
    return trips.filter(cond).select("VendorID").distinct()


# ---------------------------------------------------------------- extremes

def longest_trip_day(green: DataFrame, days=("2019-10-11", "2019-10-24", "2019-10-26",
                                             "2019-10-31")) -> DataFrame:
    """Of the candidate pickup days, the one whose longest trip is longest;
    ties go to the earliest day."""
    cond = None
    for d in days:
        cond = on_day("lpep_pickup_datetime", d) if cond is None else cond | on_day("lpep_pickup_datetime", d)
    per_day = (green.filter(cond)
               .groupBy(F.to_date("lpep_pickup_datetime").alias("pickup_date"))
               .agg(F.max("trip_distance").alias("max_trip_distance"))
               .filter(F.col("max_trip_distance").isNotNull()))
    return top_k(per_day, [F.col("max_trip_distance").desc(), F.col("pickup_date").asc()], 1)


def longest_trips_hours(yellow: DataFrame, k: int = 5, source_file: str | None = None) -> DataFrame:
    """The ``k`` longest trips in hours between pickup and drop-off."""
    t = yellow if source_file is None else yellow.filter(F.col("source_file") == source_file)
    t = t.select("tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID",
                 duration_hours("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("duration_hours"))
    return top_k(t, [F.col("duration_hours").desc_nulls_last(), F.col("tpep_pickup_datetime").asc(),
                     F.col("PULocationID").asc_nulls_last(), F.col("DOLocationID").asc_nulls_last()], k)


# ---------------------------------------------------------------- by zone

def _zone_names(zones: DataFrame) -> DataFrame:
    return zones.select(F.col("locationid").alias("_zid"), "zone")


def least_frequent_pickup_zones(yellow: DataFrame, zones: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` pickup zone names with the fewest trips; ids that are NULL,
    not integers or not in the lookup form one group with zone NULL."""
    per_id = yellow.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("n"))
    named = per_id.join(_zone_names(zones), safe_int("PULocationID", "bigint") == F.col("_zid"), "left")
    per_zone = named.groupBy("zone").agg(F.sum("n").alias("trips"))
    return top_k(per_zone, [F.col("trips").asc(), F.col("zone").asc_nulls_last()], k)


def top_pickup_zones_day(green: DataFrame, zones: DataFrame, day="2019-10-18",
                         threshold: float = 13000.0) -> DataFrame:
    """Pickup zone names whose trips on ``day`` total more than ``threshold``."""
    per_id = (green.filter(on_day("lpep_pickup_datetime", day))
              .groupBy("PULocationID").agg(F.sum("total_amount").alias("amount")))
    named = per_id.join(_zone_names(zones), safe_int("PULocationID", "bigint") == F.col("_zid"), "inner")
    return (named.groupBy("zone").agg(F.sum("amount").alias("total_amount"))
                 .filter(F.col("total_amount") > threshold)
                 .orderBy(F.col("total_amount").desc(), F.col("zone")))


def largest_tip_dropoff(green: DataFrame, zones: DataFrame, pickup_zone: str,
                        start="2019-10-01", end="2019-11-01") -> DataFrame:
    """Drop-off zone names of the largest single tip on trips from one named
    pickup zone in [start, end); a tie gives several rows."""
    z = _zone_names(zones)
    pickup_ids = z.filter(F.col("zone") == pickup_zone).select(F.col("_zid").alias("_pu"))
    t = green.filter((F.col("lpep_pickup_datetime") >= _midnight(start))
                     & (F.col("lpep_pickup_datetime") < _midnight(end)))
    t = t.join(F.broadcast(pickup_ids), safe_int("PULocationID", "bigint") == F.col("_pu"), "left_semi")
    per_id = t.groupBy("DOLocationID").agg(F.max("tip_amount").alias("tip"))
    per_zone = (per_id.join(z, safe_int("DOLocationID", "bigint") == F.col("_zid"), "inner")
                      .groupBy(F.col("zone").alias("dropoff_zone")).agg(F.max("tip").alias("tip_amount"))
                      .filter(F.col("tip_amount").isNotNull()))
    best = per_zone.agg(F.max("tip_amount").alias("_best"))
    return (per_zone.join(F.broadcast(best), F.col("tip_amount") == F.col("_best"), "inner")
                    .select("dropoff_zone", "tip_amount"))


# ---------------------------------------------------------------- profile

NUMERIC_TYPES = ("int", "bigint", "double", "float", "smallint", "tinyint")


def describe_numeric(df: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, minimum, exact quartiles and
    maximum of every integer or double column, in one pass over the data."""
    cols = [c for c, t in df.dtypes if t in NUMERIC_TYPES]
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"),
                 F.stddev_samp(v).alias(f"std{i}"), F.min(v).alias(f"min{i}"),
                 exact_percentiles(v, [0.25, 0.5, 0.75]).alias(f"q{i}"), F.max(v).alias(f"max{i}")]
    wide = df.agg(*aggs)
    rows = ", ".join(
        f"'{c}', n{i}, mean{i}, std{i}, min{i}, q{i}[0], q{i}[1], q{i}[2], max{i}"
        for i, c in enumerate(cols))
    return wide.selectExpr(
        f"stack({len(cols)}, {rows}) as (column_name, count, mean, std, min, p25, p50, p75, max)")


# ---------------------------------------------------------------- jobs over an input folder

def run_distance_bands(spark: SparkSession, root: str) -> DataFrame:
    """Green trips of October 2019 counted in five distance bands."""
    return distance_bands(Inputs(spark, root).green_trips)


def run_zero_fare_count(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips with a fare of exactly zero."""
    return zero_fare_count(Inputs(spark, root).yellow_trips)


def run_distinct_pickup_locations(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct yellow pickup location ids."""
    return distinct_pickup_locations(Inputs(spark, root).yellow_trips)


def run_trips_on_local_day(spark: SparkSession, root: str, day="2020-10-15",
                           zone: str | None = None) -> DataFrame:
    """Yellow trips starting on a day, optionally in a named time zone."""
    return trips_on_local_day(Inputs(spark, root).yellow_trips, day, zone)


def run_trips_on_local_day_zoned(spark: SparkSession, root: str, day="2020-10-15",
                                 zone: str = "Europe/Berlin") -> DataFrame:
    """Yellow trips starting on a day in a named time zone."""
    return trips_on_local_day(Inputs(spark, root).yellow_trips, day, zone)


def run_longest_trip_day(spark: SparkSession, root: str) -> DataFrame:
    """Of the candidate days, the one with the longest green trip."""
    return longest_trip_day(Inputs(spark, root).green_trips)


def run_longest_trips_hours(spark: SparkSession, root: str) -> DataFrame:
    """The five longest yellow trips in hours."""
    return longest_trips_hours(Inputs(spark, root).yellow_trips)


def run_least_frequent_pickup_zones(spark: SparkSession, root: str) -> DataFrame:
    """The five pickup zone names with the fewest yellow trips."""
    i = Inputs(spark, root)
    return least_frequent_pickup_zones(i.yellow_trips, i.taxi_zones)


def run_top_pickup_zones_day(spark: SparkSession, root: str, day="2019-10-18",
                             threshold: float = 20.0) -> DataFrame:
    """Pickup zones whose green trips on one day total more than a threshold."""
    i = Inputs(spark, root)
    return top_pickup_zones_day(i.green_trips, i.taxi_zones, day, threshold)


def run_largest_tip_dropoff(spark: SparkSession, root: str,
                            pickup_zone: str = "Quenmoor Park") -> DataFrame:
    """Drop-off zones of the largest tip on green trips from one pickup zone."""
    i = Inputs(spark, root)
    return largest_tip_dropoff(i.green_trips, i.taxi_zones, pickup_zone)


def run_describe_green_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of every numeric green-trip column."""
    green = Inputs(spark, root).green_trips
    return describe_numeric(green)
