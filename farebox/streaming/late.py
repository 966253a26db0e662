"""Which events a watermarked stream drops as late.

The watermark a message meets is the largest event time among the messages
that arrived before it in its topic partition, minus the allowed delay.  A
message whose event time is below that watermark is late and is dropped by
a windowed stream job.  The running maximum is computed in blocks of
consecutive offsets: each block's maximum is folded over the blocks before
it (a table with one row per block), then within the block, so no task
ever holds a whole partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.streaming.decode import TRIP_FIELDS, decode, decode_test_event
from farebox.sources.tables import Inputs

BLOCK = 100_000


def watermark_at_arrival(events: DataFrame, event_time: str, delay_seconds: float,
                         block: int = BLOCK) -> DataFrame:
    """Adds ``watermark``: the running maximum of earlier event times in the
    topic partition (by offset) minus the delay; NULL for the first event."""
    keys = ["topic", "topic_partition"]
    e = events.withColumn("_block", F.floor(F.col("msg_offset") / block))
    per_block = e.groupBy(*keys, "_block").agg(F.max(event_time).alias("_bmax"))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_block.withColumn("_prior", F.max("_bmax").over(before)).drop("_bmax")
    within = (Window.partitionBy(*keys, "_block").orderBy("msg_offset")
              .rangeBetween(Window.unboundedPreceding, -1))
    e = e.join(prior, [*keys, "_block"], "left").withColumn("_inside", F.max(event_time).over(within))
    running = F.greatest(F.col("_prior"), F.col("_inside"))
    delay = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(delay_seconds))
    return e.withColumn("watermark", running - delay).drop("_block", "_prior", "_inside")


def late_events(events: DataFrame, event_time: str, delay_seconds: float) -> DataFrame:
    """Events whose time is below the watermark they meet, with the lateness in seconds.

    Such an event is dropped for certain only when its window is closed too: a windowed
    job still counts it as long as the watermark has not reached the window's end."""
    w = watermark_at_arrival(events, event_time, delay_seconds)
    late = w.filter(F.col(event_time) < F.col("watermark"))
    return late.select("topic", "topic_partition", "msg_offset", "msg_id",
                       F.col(event_time).alias("event_time"), "watermark",
                       ((F.unix_micros("watermark") - F.unix_micros(event_time)) / F.lit(1e6))
                       .alias("seconds_late"))


def late_event_drops(test_messages: DataFrame, trip_messages: DataFrame) -> DataFrame:
    """Late events of both topics, and whether their window was closed (``window_closed``).

    Test events meet a 1-second watermark on their event timestamp and belong to their
    minute; trips meet 5 seconds on the drop-off time and stay open for 5 minutes after it."""
    meta = ["topic", "topic_partition", "msg_offset", "msg_id"]
    tests = test_messages.select(*meta, *decode_test_event()).filter(F.col("event_timestamp").isNotNull())
    trips = trip_messages.select(*meta, *decode(TRIP_FIELDS)).filter(
        F.col("lpep_dropoff_datetime").isNotNull())
    minute_end = F.timestamp_seconds((F.floor(F.unix_seconds("event_time") / 60) + 1) * 60)
    session_end = F.col("event_time") + F.expr("INTERVAL 5 MINUTES")
    return (late_events(tests, "event_timestamp", 1.0).withColumn("window_closed", minute_end <= F.col("watermark"))
            .unionByName(late_events(trips, "lpep_dropoff_datetime", 5.0)
                         .withColumn("window_closed", session_end <= F.col("watermark"))))


def run_late_event_drops(spark: SparkSession, root: str) -> DataFrame:
    """Events of both topics that arrive behind their stream's watermark."""
    i = Inputs(spark, root)
    return late_event_drops(i.test_messages, i.trip_messages)
