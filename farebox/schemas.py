"""Schemas of the raw trip files and a small description of each service.

One description drives every job that treats green and yellow alike: which
columns hold the pickup and drop-off times, the column order of its monthly
files, and the constants its staging model adds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

YELLOW_COLUMNS = [
    ("VendorID", T.StringType(), "Technology provider of the record: 1, 2 or 6"),
    ("tpep_pickup_datetime", T.TimestampNTZType(), "Meter engaged, wall-clock time"),
    ("tpep_dropoff_datetime", T.TimestampNTZType(), "Meter disengaged, wall-clock time"),
    ("passenger_count", T.IntegerType(), "Passengers as entered by the driver"),
    ("trip_distance", T.DoubleType(), "Elapsed distance in miles"),
    ("RatecodeID", T.StringType(), "Final rate code"),
    ("store_and_fwd_flag", T.StringType(), "Y when held in the vehicle before sending"),
    ("PULocationID", T.StringType(), "Pickup zone id"),
    ("DOLocationID", T.StringType(), "Drop-off zone id"),
    ("payment_type", T.IntegerType(), "How the passenger paid"),
    ("fare_amount", T.DoubleType(), "Time-and-distance fare"),
    ("extra", T.DoubleType(), "Extras and surcharges"),
    ("mta_tax", T.DoubleType(), "MTA tax"),
    ("tip_amount", T.DoubleType(), "Card tips"),
    ("tolls_amount", T.DoubleType(), "Tolls paid"),
    ("improvement_surcharge", T.DoubleType(), "Improvement surcharge"),
    ("total_amount", T.DoubleType(), "Total charged, cash tips excluded"),
    ("congestion_surcharge", T.DoubleType(), "Congestion surcharge"),
]

GREEN_COLUMNS = [
    ("VendorID", T.StringType(), "Technology provider of the record: 1, 2 or 6"),
    ("lpep_pickup_datetime", T.TimestampNTZType(), "Meter engaged, wall-clock time"),
    ("lpep_dropoff_datetime", T.TimestampNTZType(), "Meter disengaged, wall-clock time"),
    ("store_and_fwd_flag", T.StringType(), "Y when held in the vehicle before sending"),
    ("RatecodeID", T.StringType(), "Final rate code"),
    ("PULocationID", T.StringType(), "Pickup zone id"),
    ("DOLocationID", T.StringType(), "Drop-off zone id"),
    ("passenger_count", T.IntegerType(), "Passengers as entered by the driver"),
    ("trip_distance", T.DoubleType(), "Elapsed distance in miles"),
    ("fare_amount", T.DoubleType(), "Time-and-distance fare"),
    ("extra", T.DoubleType(), "Extras and surcharges"),
    ("mta_tax", T.DoubleType(), "MTA tax"),
    ("tip_amount", T.DoubleType(), "Card tips"),
    ("tolls_amount", T.DoubleType(), "Tolls paid"),
    ("ehail_fee", T.DoubleType(), "E-hail fee"),
    ("improvement_surcharge", T.DoubleType(), "Improvement surcharge"),
    ("total_amount", T.DoubleType(), "Total charged, cash tips excluded"),
    ("payment_type", T.IntegerType(), "How the passenger paid"),
    ("trip_type", T.IntegerType(), "1 street hail, 2 dispatch"),
    ("congestion_surcharge", T.DoubleType(), "Congestion surcharge"),
]

FHV_COLUMNS = [
    ("dispatching_base_num", T.StringType(), "Licence of the dispatching base"),
    ("pickup_datetime", T.TimestampNTZType(), "Pickup, wall-clock time"),
    ("dropoff_datetime", T.TimestampNTZType(), "Drop-off, wall-clock time"),
    ("pulocationid", T.StringType(), "Pickup zone id"),
    ("dolocationid", T.StringType(), "Drop-off zone id"),
    ("sr_flag", T.StringType(), "1 for a shared ride"),
    ("affiliated_base_number", T.StringType(), "Licence of the affiliated base"),
]

ZONE_COLUMNS = [
    ("locationid", T.LongType(), "Zone id"),
    ("borough", T.StringType(), "Borough"),
    ("zone", T.StringType(), "Zone name"),
    ("service_zone", T.StringType(), "Service zone"),
]

LINEAGE_COMMENTS = {
    "unique_row_id": "Hash identifying the trip across monthly files",
    "filename": "Monthly file the row was loaded from",
}


def struct_of(columns) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t, _ in columns])


@dataclass(frozen=True)
class Service:
    """What distinguishes one trip service's files and models."""

    name: str
    label: str
    columns: tuple
    pickup: str
    dropoff: str
    file_prefix: str

    @property
    def schema(self) -> T.StructType:
        return struct_of(self.columns)

    @property
    def column_names(self) -> list[str]:
        return [c[0] for c in self.columns]

    def file_name(self, year: int, month: int) -> str:
        return f"{self.file_prefix}_{year:04d}-{month:02d}.csv"


YELLOW = Service("yellow", "Yellow", tuple(YELLOW_COLUMNS), "tpep_pickup_datetime",
                 "tpep_dropoff_datetime", "yellow_tripdata")
GREEN = Service("green", "Green", tuple(GREEN_COLUMNS), "lpep_pickup_datetime",
                "lpep_dropoff_datetime", "green_tripdata")
FHV = Service("fhv", "FHV", tuple(FHV_COLUMNS), "pickup_datetime", "dropoff_datetime",
              "fhv_tripdata")

SERVICES = {s.name: s for s in (YELLOW, GREEN, FHV)}
