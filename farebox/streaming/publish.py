"""Publishing a trip table to a topic as JSON messages, one per row.

The rows are encoded by Spark tasks in parallel and written as one batch,
instead of a client sending row after row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import strict_int_text, ts_text
from farebox.streaming.topics import FileTopic
from farebox.sources.tables import Inputs
from farebox.workspace import Workspace

EPOCH_TEXT = "1970-01-01 00:00:00"

PUBLISHED_SCHEMA = ("lpep_pickup_datetime string, lpep_dropoff_datetime string, PULocationID int, "
                    "DOLocationID int, passenger_count int, trip_distance double, tip_amount double")


def cleaned_trip_fields(trips: DataFrame) -> list[Column]:
    """The seven published fields after defaults: missing times become the
    epoch, ids 0, passengers 1, distance and tip 0.0."""
    return [
        F.coalesce(ts_text("lpep_pickup_datetime"), F.lit(EPOCH_TEXT)).alias("lpep_pickup_datetime"),
        F.coalesce(ts_text("lpep_dropoff_datetime"), F.lit(EPOCH_TEXT)).alias("lpep_dropoff_datetime"),
        F.coalesce(strict_int_text("PULocationID"), F.lit(0)).alias("PULocationID"),
        F.coalesce(strict_int_text("DOLocationID"), F.lit(0)).alias("DOLocationID"),
        F.coalesce(F.col("passenger_count").cast("int"), F.lit(1)).alias("passenger_count"),
        F.coalesce(F.col("trip_distance").cast("double"), F.lit(0.0)).alias("trip_distance"),
        F.coalesce(F.col("tip_amount").cast("double"), F.lit(0.0)).alias("tip_amount"),
    ]


def encode_json(df: DataFrame, all_text: bool = False) -> DataFrame:
    """One ``msg_value`` per row: the row as a UTF-8 JSON object, NULLs written
    as JSON null.  ``all_text`` sends every value as text, times as
    'yyyy-MM-dd HH:mm:ss'."""
    cols = df.columns
    if all_text:
        fields = [(ts_text(c) if t.startswith("timestamp") else F.col(c).cast("string")).alias(c)
                  for c, t in df.dtypes]
    else:
        fields = [F.col(c) for c in cols]
    return df.select(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("msg_value"))


def publish_trips(trips: DataFrame, topic: FileTopic) -> None:
    """Sends each row as a message of its seven cleaned fields."""
    topic.publish(encode_json(trips.select(*cleaned_trip_fields(trips))))


def read_published(topic: FileTopic) -> DataFrame:
    """The published messages decoded back into their seven fields."""
    return topic.read().select(F.from_json("msg_value", PUBLISHED_SCHEMA).alias("m")).select("m.*")


def run_publish_green_trips(spark: SparkSession, root: str,
                            source_file: str = "green_tripdata_2019-10.csv") -> DataFrame:
    """Publishes one monthly green file to the green-trips topic and reads it back."""
    ws = Workspace(spark, "publish")
    topic = FileTopic(spark, ws.path("topic_green-trips"), "green-trips")
    month = Inputs(spark, root).green_trips.filter(F.col("source_file") == source_file)
    publish_trips(month, topic)
    return read_published(topic)
