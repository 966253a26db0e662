"""Trips that a fare audit should look at."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.timeparts import month_start
from farebox.operators.percentiles import with_percentiles
from farebox.schemas import GREEN, YELLOW, Service
from farebox.sources.tables import Inputs
from farebox.workspace import Workspace

TRIP = ["VendorID", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID", "trip_distance", "fare_amount"]


def paid_trips(trips: DataFrame, service: Service) -> DataFrame:
    """Trips paid in cash or by card with a positive fare and distance.

    Rows that differ in nothing but their file and the congestion surcharge, which the
    first file lacks, are one trip.
    """
    once = trips.drop("source_file", "congestion_surcharge").distinct()
    paid = once.filter("fare_amount > 0 AND trip_distance > 0 AND payment_type IN (1, 2)")
    named = paid.withColumnsRenamed({service.pickup: "pickup_datetime", service.dropoff: "dropoff_datetime"})
    return named.select(F.lit(service.label).alias("service_type"), *TRIP)


def fare_outliers(trips: DataFrame, ws: Workspace) -> DataFrame:
    """Trips (``paid_trips``) whose fare is above the 97th percentile of their service and month."""
    trips.withColumn("month", month_start("pickup_datetime")).write.parquet(ws.path("paid"))
    paid = trips.sparkSession.read.parquet(ws.path("paid"))
    rows = with_percentiles(paid, ["service_type", "month"], "fare_amount", {"p97": "0.97", "p95": "0.95", "p90": "0.90"}, ws)
    return rows.filter("above_p97").select("service_type", *TRIP, "p97", "p95", "p90")


def run_fare_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Unusually high fares of the yellow and green services."""
    inputs = Inputs(spark, root)
    trips = paid_trips(inputs.yellow_trips, YELLOW).unionByName(paid_trips(inputs.green_trips, GREEN))
    return fare_outliers(trips, Workspace(spark, "fare-outliers"))
