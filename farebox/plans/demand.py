"""Demand, payments and restated totals over the trips of all services."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions import month_start, payment_description, strict_int_text
from farebox.schemas import FHV, GREEN, YELLOW, Service
from farebox.sources.tables import Inputs

# Columns that tell trips of one service apart: vendor or base, times and zones.
TRIP_KEYS = {
    "yellow": ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"),
    "green": ("VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID"),
    "for_hire": ("dispatching_base_num", "pickup_datetime", "dropoff_datetime", "pulocationid", "dolocationid"),
}

SERVICE_LABELS = {"yellow": YELLOW.label, "green": GREEN.label, "for_hire": FHV.label}


def zone_demand_daily(trips: dict[str, DataFrame], zones: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Trips per zone and day of each service, days without trips included, and
    the mean over seven days.

    Rows of one service with equal ``TRIP_KEYS`` are one trip, whatever their file.
    A trip counts for the zone id its pickup holds as text.  The mean leaves out
    days before ``first``.
    """
    counts = []
    for service, rows in trips.items():
        keys = TRIP_KEYS[service]
        day = F.to_date(keys[1])
        counts.append(rows.where(day.between(F.lit(first), F.lit(last))).select(*keys).distinct()
                      .groupBy(day.alias("day"), strict_int_text(keys[3], "bigint").alias("locationid"))
                      .agg(F.count("*").alias("n")).withColumn("service", F.lit(service)))
    totals = (reduce(DataFrame.unionByName, counts).groupBy("day", "locationid")
              .agg(*[F.sum(F.when(F.col("service") == s, F.col("n"))).alias(s) for s in trips]))
    days = zones.select("locationid", "borough", "zone", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    filled = (days.join(totals, ["day", "locationid"], "left")
              .select("day", "locationid", "borough", "zone", *[F.coalesce(s, F.lit(0)).alias(s) for s in trips]))
    week = Window.partitionBy("locationid").orderBy("day").rowsBetween(-6, 0)
    return (filled.withColumn("trips", sum(F.col(s) for s in trips))
            .withColumn("trips_7day_mean", F.avg("trips").over(week)))


def payment_mix(trips: DataFrame, service: Service) -> DataFrame:
    """Trips, revenue and share of trips per quarter and payment type.

    Rows that differ in nothing but their file and the congestion surcharge,
    which the first file lacks, are one trip.
    """
    once = trips.drop("source_file", "congestion_surcharge").distinct()
    quarter = F.concat(F.year(service.pickup), F.lit("/Q"), F.quarter(service.pickup))
    mix = (once.groupBy(quarter.alias("year_quarter"), payment_description("payment_type").alias("payment_type_description"))
           .agg(F.count("*").alias("trips"),
                F.sum(F.col("total_amount").cast("decimal(18,2)")).cast("decimal(18,2)").alias("total_amount")))
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy("year_quarter"))
    return mix.select(F.lit(service.label).alias("service_type"), "*", share.alias("trip_share"))


NAMES = ["VendorID", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID"]


def stated_totals(trips: DataFrame, service: Service) -> DataFrame:
    """Each trip with the first and the last monthly file that holds it (``source_file`` and ``total``).

    A file's total for a trip is the largest among its rows.
    """
    keys = [F.col(c).alias(name) for c, name in zip(TRIP_KEYS[service.name], NAMES)]
    stated = trips.select(*keys, "source_file", "total_amount").groupBy(*NAMES, "source_file").agg(
        F.max("total_amount").alias("total"))
    file = F.struct("source_file", "total")
    return stated.groupBy(*NAMES).agg(F.min(file).alias("first"), F.max(file).alias("last"))


def restated_trips(trips: DataFrame, service: Service) -> DataFrame:
    """Trips whose first and last monthly file state different totals."""
    first, last = F.col("first.total"), F.col("last.total")
    return (stated_totals(trips, service).where(_is_restated())
            .select(F.lit(service.label).alias("service_type"), *NAMES,
                    F.col("first.source_file").alias("first_file"), F.col("last.source_file").alias("last_file"),
                    first.alias("first_total_amount"), last.alias("last_total_amount"),
                    F.round(last - first, 2).alias("change")))


def _is_restated() -> Column:
    """A missing total differs from any number."""
    return ((F.col("first.source_file") != F.col("last.source_file"))
            & ~F.col("first.total").eqNullSafe(F.col("last.total")))


def revenue_as_restated(trips: DataFrame, service: Service) -> DataFrame:
    """Monthly revenue by the first and by the last file that holds each trip."""
    first, last = (F.sum(F.col(f"{end}.total").cast("decimal(18,2)")).cast("decimal(18,2)") for end in ("first", "last"))
    months = stated_totals(trips, service).groupBy(F.to_date(month_start("pickup_datetime")).alias("revenue_month")).agg(
        F.count("*").alias("trips"), F.count_if(_is_restated()).alias("restated_trips"),
        first.alias("first_total_amount"), last.alias("last_total_amount"))
    change = (F.col("last_total_amount") - F.col("first_total_amount")).cast("decimal(18,2)")
    return months.select(F.lit(service.label).alias("service_type"), "*", change.alias("change"))


def peak_trips(trips: dict[str, DataFrame], first: dt.date, last: dt.date) -> DataFrame:
    """The most trips of each service under way at once, for every day of the period, and since when.

    A trip is under way from its pickup until just before its drop-off; rows with equal
    ``TRIP_KEYS`` are one trip.  Pickups count 1 and drop-offs -1, summed by moment, so a
    day has one row for each second at most, however many trips.  Days are then worked on
    apart, each from the number of trips that last into it.
    """
    moments = []
    for service, rows in trips.items():
        keys = TRIP_KEYS[service]
        start, end = F.col(keys[1]), F.col(keys[2])
        once = rows.select(*keys).where((end > start) & (F.to_date(start) <= F.lit(last))).distinct()
        ends = F.inline(F.array(*[F.struct(time.alias("at"), F.lit(change).alias("change")) for time, change in ((start, 1), (end, -1))]))
        midnights = rows.sparkSession.range(1).select(
            F.explode(F.sequence(F.lit(first), F.lit(last)).cast("array<timestamp_ntz>")).alias("at"), F.lit(0).alias("change"))
        moments.append(once.select(ends).unionByName(midnights).withColumn("service_type", F.lit(SERVICE_LABELS[service])))
    changes = (reduce(DataFrame.unionByName, moments).where(F.to_date("at") <= F.lit(last))
               .groupBy("service_type", F.to_date("at").alias("day"), "at").agg(F.sum("change").alias("change")))
    earlier = Window.partitionBy("service_type").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (changes.groupBy("service_type", "day").agg(F.sum("change").alias("change"))
               .select("service_type", "day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried")))
    so_far = Window.partitionBy("service_type", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    under_way = (changes.where(F.col("day") >= F.lit(first)).join(carried, ["service_type", "day"])
                 .select("service_type", "day", "at", (F.col("carried") + F.sum("change").over(so_far)).alias("trips")))
    peak = F.min(F.struct((-F.col("trips")).alias("negative"), "at"))
    return under_way.groupBy("service_type", "day").agg(peak.alias("peak")).select(
        "service_type", "day", (-F.col("peak.negative")).alias("peak_trips"), F.col("peak.at").alias("peak_at"))


def run_zone_demand_daily(spark: SparkSession, root: str, first: str = "2019-01-01", last: str = "2021-12-31") -> DataFrame:
    """Daily trips per pickup zone over all three services."""
    inputs = Inputs(spark, root)
    trips = {"yellow": inputs.yellow_trips, "green": inputs.green_trips, "for_hire": inputs.fhv_trips}
    return zone_demand_daily(trips, inputs.taxi_zones, dt.date.fromisoformat(first), dt.date.fromisoformat(last))


def run_quarterly_payment_mix(spark: SparkSession, root: str) -> DataFrame:
    """How riders of the yellow and green services pay, by quarter."""
    inputs = Inputs(spark, root)
    return payment_mix(inputs.yellow_trips, YELLOW).unionByName(payment_mix(inputs.green_trips, GREEN))


def run_restated_trips(spark: SparkSession, root: str) -> DataFrame:
    """Yellow and green trips that a later file repeats with another total."""
    inputs = Inputs(spark, root)
    return restated_trips(inputs.yellow_trips, YELLOW).unionByName(restated_trips(inputs.green_trips, GREEN))


def run_revenue_as_restated(spark: SparkSession, root: str) -> DataFrame:
    """Monthly yellow and green revenue as first reported and as it stands now."""
    inputs = Inputs(spark, root)
    return revenue_as_restated(inputs.yellow_trips, YELLOW).unionByName(revenue_as_restated(inputs.green_trips, GREEN))


def run_peak_trips_under_way(spark: SparkSession, root: str, first: str = "2019-01-01", last: str = "2021-12-31") -> DataFrame:
    """Vehicles that each service needed at least, day by day."""
    inputs = Inputs(spark, root)
    trips = {"yellow": inputs.yellow_trips, "green": inputs.green_trips, "for_hire": inputs.fhv_trips}
    return peak_trips(trips, dt.date.fromisoformat(first), dt.date.fromisoformat(last))
