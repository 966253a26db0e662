"""The stream jobs, each written once for streams and for tables.

Event times are instants.  Watermarks bound the state a query keeps; a
row later than the watermark at the time it arrives is dropped, as the
late-event report shows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.streaming.decode import FULL_TRIP_FIELDS, TRIP_FIELDS, decode, decode_test_event
from farebox.streaming.sinks import UpsertSink, default_state_partitions, run_stream
from farebox.streaming.topics import END_OF_STREAM, END_OF_STREAM_TIME, FileTopic, count_messages
from farebox.sources.tables import Inputs
from farebox.workspace import Workspace

TEST_EVENT_WATERMARK = "1 second"
TRIP_WATERMARK = "5 seconds"


def _end_time():
    return F.lit(END_OF_STREAM_TIME).cast("timestamp")


def _with_end_marker(messages: DataFrame, event_time: str) -> DataFrame:
    """Gives the end-of-stream control message an event time past every event."""
    is_end = F.col("msg_value") == END_OF_STREAM
    return messages.withColumn(event_time, F.when(is_end, _end_time()).otherwise(F.col(event_time)))


def _drop_end_marker(df: DataFrame, event_time: str) -> DataFrame:
    # The test reads the event time, so it stays above the watermark and the
    # marker still moves it.
    return df.filter(F.col(event_time) < _end_time())


# ---------------------------------------------------------------- decoding and copies

def decode_trip_messages(messages: DataFrame) -> DataFrame:
    """msg_id, parsed and the seven typed trip fields of every message."""
    return messages.select("msg_id", *decode(TRIP_FIELDS))


def decode_test_events(messages: DataFrame) -> DataFrame:
    """test_data and event_timestamp of every message that is one JSON object."""
    d = messages.select(*decode_test_event())
    return d.filter("parsed").select("test_data", "event_timestamp")


def new_test_events(messages: DataFrame) -> DataFrame:
    """Like ``decode_test_events``, with the id of each message."""
    return messages.select("msg_id", *decode_test_event()).filter("parsed").drop("parsed")


def full_trips(messages: DataFrame) -> DataFrame:
    """The twenty typed green-trip columns of every message that is one JSON object."""
    d = messages.select(*decode(FULL_TRIP_FIELDS))
    return d.filter("parsed").drop("parsed")


# ---------------------------------------------------------------- windows

def tumbling_hit_counts(messages: DataFrame, size: str = "1 minute",
                        delay: str | None = TEST_EVENT_WATERMARK) -> DataFrame:
    """num_hits per test value and tumbling window of event time; the window
    start is reported as ``event_hour``.  ``delay=None`` keeps late rows."""
    d = messages.select(*decode_test_event())
    d = d.filter(F.col("test_data").isNotNull() & F.col("event_timestamp").isNotNull())
    if delay:
        d = d.withWatermark("event_timestamp", delay)
    agg = d.groupBy(F.window("event_timestamp", size).alias("w"), "test_data").agg(
        F.count(F.lit(1)).alias("num_hits"))
    return agg.select(F.col("w.start").alias("event_hour"), "test_data", "num_hits")


def session_streaks(messages: DataFrame, gap: str = "5 minutes",
                    delay: str | None = TRIP_WATERMARK) -> DataFrame:
    """Sessions of trips per pickup and drop-off pair on drop-off time; a session
    continues while the next trip is at most ``gap`` later.  trip_streak counts
    its trips with a pickup id."""
    d = messages.select("msg_value", *decode(TRIP_FIELDS)).withColumn(
        "event_time", F.col("lpep_dropoff_datetime"))
    if not messages.isStreaming:
        d = d.filter(F.col("event_time").isNotNull())
        return sessions_of_table(d, ["PULocationID", "DOLocationID"], "event_time", gap,
                                 "PULocationID", "trip_streak")
    d = _with_end_marker(d, "event_time").filter(F.col("event_time").isNotNull())
    if delay:
        d = d.withWatermark("event_time", delay)
    d = _drop_end_marker(d, "event_time")
    agg = d.groupBy(F.session_window("event_time", gap).alias("s"), "PULocationID",
                    "DOLocationID").agg(F.count("PULocationID").alias("trip_streak"))
    return agg.select(F.col("s.start").alias("window_start"), F.col("s.end").alias("window_end"),
                      "PULocationID", "DOLocationID", "trip_streak")


# Length of the time chunks a key's events are split into for batch sessions.
SESSION_CHUNK_SECONDS = 3600


def sessions_of_table(events: DataFrame, keys: list[str], ts: str, gap: str, counted: str,
                      name: str, chunk_seconds: int = SESSION_CHUNK_SECONDS) -> DataFrame:
    """Gap sessions per key over a table, with busy keys split across tasks.

    Each key's events are cut into time chunks and sessionised per (key,
    chunk), so one key holding a large share of the rows is spread over as
    many tasks as it has chunks.  A chunk's first session continues the
    previous chunk's last one when the gap between them is at most ``gap``;
    that is decided on one summary row per (key, chunk).  The result equals
    ``session_window`` over the whole table: a session runs from its first
    event to its last event plus the gap.
    """
    gap_us = F.expr(f"INTERVAL {gap}")
    e = events.withColumn("_chunk", F.floor(F.unix_seconds(F.col(ts)) / chunk_seconds))
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy(ts)
    e = e.withColumn("_prev", F.lag(ts).over(in_chunk))
    e = e.withColumn("_new", F.when(F.col("_prev").isNull() | (F.col(ts) > F.col("_prev") + gap_us), 1)
                     .otherwise(0))
    e = e.withColumn("_local", F.sum("_new").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
    chunks = e.groupBy(*keys, "_chunk").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"),
                                            F.max("_local").alias("_n"))
    by_chunk = Window.partitionBy(*keys).orderBy("_chunk")
    chunks = chunks.withColumn("_joins", F.when(
        F.col("_first") <= F.lag("_last").over(by_chunk) + gap_us, 1).otherwise(0))
    before = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_base", F.coalesce(F.sum(F.col("_n") - F.col("_joins")).over(before),
                                                   F.lit(0)))
    c = chunks.select(*[F.col(k).alias(f"_c_{k}") for k in keys], F.col("_chunk").alias("_c_chunk"),
                      "_base", "_joins")
    cond = [F.col(k).eqNullSafe(F.col(f"_c_{k}")) for k in keys] + [F.col("_chunk") == F.col("_c_chunk")]
    j = e.join(c, cond, "inner").withColumn("_session", F.col("_base") + F.col("_local") - F.col("_joins"))
    return (j.groupBy(*keys, "_session")
             .agg(F.min(ts).alias("window_start"), (F.max(ts) + gap_us).alias("window_end"),
                  F.count(counted).alias(name))
             .select("window_start", "window_end", *keys, name))


def longest_streaks(sessions: DataFrame) -> DataFrame:
    """Every session whose streak equals the longest one, by window start."""
    best = sessions.agg(F.max("trip_streak").alias("_best"))
    return (sessions.join(F.broadcast(best), F.col("trip_streak") == F.col("_best"), "inner")
                    .drop("_best").orderBy("window_start", "PULocationID", "DOLocationID"))


# ---------------------------------------------------------------- running the jobs on a topic

def land_topic(messages: DataFrame, ws: Workspace, name: str, files: int | None = None) -> FileTopic:
    """Copies topic messages into a file topic of this workspace."""
    topic = FileTopic(messages.sparkSession, ws.path(f"topic_{name}"), name)
    topic.publish(messages, files)
    return topic


def copy_to_table(stream: DataFrame, ws: Workspace, name: str, available_now: bool = True) -> DataFrame:
    """Appends a stream to a Parquet table, checkpointed; returns the table."""
    path = ws.path(name)
    run_stream(stream, ws.path(f"_checkpoints/{name}"), "append", path=path,
               available_now=available_now)
    return stream.sparkSession.read.parquet(path)


def follow_new_test_events(topic: FileTopic, ws: Workspace, available_now: bool = False) -> StreamingQuery:
    """Appends the test events published from now on to the table ``events`` of ``ws``.

    The first call fixes where "now" is; later calls with the same ``ws`` go on where
    the last one stopped, so what was published in between is stored as well.
    """
    stream = topic.read_stream_from("latest", ws.path("_checkpoints/events-start.json"))
    return run_stream(new_test_events(stream), ws.path("_checkpoints/events"), "append", path=ws.path("events"),
                      available_now=available_now)


def upsert_to_table(stream: DataFrame, ws: Workspace, name: str, keys: list[str],
                    available_now: bool = True) -> DataFrame:
    """Runs an updating aggregate into an upsert sink; returns the table."""
    sink = UpsertSink(stream.sparkSession, ws.path(name), keys)
    run_stream(stream, ws.path(f"_checkpoints/{name}"), "update", upsert=sink,
               available_now=available_now,
               state_partitions=default_state_partitions(stream.sparkSession))
    return sink.read()


def run_decode_trip_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every trip message decoded into typed fields."""
    return decode_trip_messages(Inputs(spark, root).trip_messages)


def run_stream_test_events_copy(spark: SparkSession, root: str) -> DataFrame:
    """Streams the test topic from its earliest offset into an events table."""
    ws = Workspace(spark, "test-events")
    topic = land_topic(Inputs(spark, root).test_messages, ws, "test-topic")
    return copy_to_table(decode_test_events(topic.read_stream()), ws, "events")


def run_tumbling_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Streams the test topic into the upserted one-minute hit counts."""
    ws = Workspace(spark, "hit-counts")
    topic = land_topic(Inputs(spark, root).test_messages, ws, "test-topic")
    return upsert_to_table(tumbling_hit_counts(topic.read_stream()), ws, "hit_counts",
                           ["event_hour", "test_data"])


#: Trips join into sessions in each task before they move, so a pair with a large share of
#: all trips sends a few sessions to the task that keeps its state, not all its trips.
MERGE_FIRST = {"spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"}


def stream_session_streaks(topic: FileTopic, ws: Workspace, name: str = "sessions") -> DataFrame:
    """Drains a bounded trip topic through the session job and closes it, so
    that every session is emitted; returns the sink table."""
    stream = session_streaks(topic.read_stream())
    path, checkpoint = ws.path(name), ws.path(f"_checkpoints/{name}")
    run_stream(stream, checkpoint, "append", path=path, available_now=True,
               state_partitions=default_state_partitions(topic.spark), settings=MERGE_FIRST)
    topic.close()
    run_stream(session_streaks(topic.read_stream()), checkpoint, "append", path=path,
               available_now=True, settings=MERGE_FIRST)
    return topic.spark.read.parquet(path)


def run_session_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Streams the trip topic through the 5-minute session job and closes it."""
    ws = Workspace(spark, "sessions")
    topic = land_topic(Inputs(spark, root).trip_messages, ws, "green-trips")
    return stream_session_streaks(topic, ws)


def run_longest_streaks(spark: SparkSession, root: str) -> DataFrame:
    """The sessions with the longest trip streak."""
    return longest_streaks(run_session_streaks(spark, root))


def run_count_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages per topic of the trip and test topics, read from the start."""
    i = Inputs(spark, root)
    return count_messages(i.trip_messages.select("topic").unionByName(i.test_messages.select("topic")))
