"""Live alerts on trips that move unusually slowly for where they start."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import strict_int_text
from farebox.operators.percentiles import ranked_percentiles
from farebox.schemas import GREEN, YELLOW
from farebox.sources.tables import Inputs
from farebox.streaming.decode import TRIP_FIELDS, decode
from farebox.streaming.jobs import copy_to_table, land_topic
from farebox.workspace import Workspace


def pace(pickup: str, dropoff: str) -> Column:
    """Seconds a mile; NULL unless the trip took time and covered a distance."""
    seconds = (F.unix_micros(F.col(dropoff).cast("timestamp")) - F.unix_micros(F.col(pickup).cast("timestamp"))) / F.lit(1e6)
    return F.when((seconds > 0) & (F.col("trip_distance") > 0), seconds / F.col("trip_distance"))


def usual_pace(history: DataFrame, ws: Workspace) -> DataFrame:
    """The pace that nine of ten trips from each zone stayed below: ``zone``, ``usual_pace_p90``.

    ``history`` has ``zone`` and ``pace``.  The result is a stored table of one row for each zone."""
    found = ranked_percentiles(history.filter("zone IS NOT NULL AND pace IS NOT NULL"), ["zone"], "pace", ["0.9"], ws)
    found.select("zone", F.col("percentiles")[0].alias("usual_pace_p90")).write.parquet(ws.path("usual-pace"))
    return history.sparkSession.read.parquet(ws.path("usual-pace"))


def slow_trips(messages: DataFrame, usual: DataFrame) -> DataFrame:
    """Messages of trips slower than ``usual_pace`` of their pickup zone.  Nothing is too late for an alert."""
    trips = messages.select("msg_id", *decode(TRIP_FIELDS)).withColumn("pace", pace("lpep_pickup_datetime", "lpep_dropoff_datetime"))
    return (trips.join(usual, F.col("PULocationID") == F.col("zone")).filter(F.col("pace") > F.col("usual_pace_p90"))
            .select("msg_id", "PULocationID", "DOLocationID", "lpep_dropoff_datetime", "pace", "usual_pace_p90"))


def run_live_slow_trips(spark: SparkSession, root: str) -> DataFrame:
    """Streams the trip topic against the history of yellow and green trips into a table of alerts."""
    ws, inputs = Workspace(spark, "slow-trips"), Inputs(spark, root)
    history = reduce(DataFrame.unionByName, [
        inputs.trips(s.name).select(strict_int_text("PULocationID").alias("zone"), pace(s.pickup, s.dropoff).alias("pace"))
        for s in (YELLOW, GREEN)])
    topic = land_topic(inputs.trip_messages, ws, "green-trips")
    return copy_to_table(slow_trips(topic.read_stream(), usual_pace(history, ws)), ws, "slow_trips")
