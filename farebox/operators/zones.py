"""Joins of trips to the zone dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def known_zones(zones: DataFrame) -> DataFrame:
    """Zones whose borough is known."""
    return zones.filter(F.col("borough") != "Unknown")


def join_zone_pair(trips: DataFrame, zones: DataFrame, pickup: str = "pickup_locationid",
                   dropoff: str = "dropoff_locationid") -> DataFrame:
    """Inner-joins the dimension once for each end of the trip.

    Adds pickup_borough, pickup_zone, dropoff_borough and dropoff_zone; a
    trip is kept only when both ids match, so NULL ids drop out.
    """
    z = zones.select("locationid", "borough", "zone")
    pu = z.select(F.col("locationid").alias("_pu_id"), F.col("borough").alias("pickup_borough"),
                  F.col("zone").alias("pickup_zone"))
    do = z.select(F.col("locationid").alias("_do_id"), F.col("borough").alias("dropoff_borough"),
                  F.col("zone").alias("dropoff_zone"))
    out = (trips.join(pu, F.col(pickup).cast("bigint") == F.col("_pu_id"), "inner")
                .join(do, F.col(dropoff).cast("bigint") == F.col("_do_id"), "inner"))
    return out.drop("_pu_id", "_do_id")
