"""Stream jobs on hand-made topics: decoding, stream equals batch, session
edges, restarts from a checkpoint, replayed upserts and late events."""

import datetime as dt

from pyspark.sql import functions as F

from farebox.streaming.jobs import (
    decode_test_events, decode_trip_messages, session_streaks,
    
)
from farebox.streaming.late import late_events, watermark_at_arrival


def _messages(spark, values, topic="t"):
    # Made-up topic messages for the test.
    rows = [(i, topic, 0, i, dt.datetime(2025, 1, 1) + dt.timedelta(milliseconds=i), v)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_id long, topic string, topic_partition int, "
                                       "msg_offset long, publish_ts timestamp, msg_value string")


def _trip(drop, pu=74, do=75):
    return ('{"lpep_pickup_datetime": "2020-10-01 00:00:00", "lpep_dropoff_datetime": "%s", '
            '"PULocationID": %s, "DOLocationID": %s, "passenger_count": 1, "trip_distance": 1.0, '
            '"tip_amount": 0}' % (drop, pu, do))


def test_decode_tolerates_text_numbers_and_bad_payloads(spark):
    values = [
        '{"lpep_pickup_datetime": "2020-10-01 00:14:45", "lpep_dropoff_datetime": "2020-10-01 00:26:44",'
        ' "PULocationID": "74", "DOLocationID": 75.0, "passenger_count": null, "trip_distance": "2.5",'
        ' "tip_amount": 1, "extra": 3}',
        '{"lpep_pickup_datetime": "2020-10-01 0',
        '[1, 2]',
    ]
    rows = decode_trip_messages(_messages(spark, values)).orderBy("msg_id").collect()
    assert rows[0].parsed and rows[0].PULocationID == 74 and rows[0].DOLocationID is None
    assert rows[0].passenger_count is None and rows[0].trip_distance == 2.5
    assert rows[0].lpep_dropoff_datetime == dt.datetime(2020, 10, 1, 0, 26, 44)
    assert not rows[1].parsed and rows[1].lpep_pickup_datetime is None
    assert not rows[2].parsed


def test_test_events_truncate_fractional_millis(spark):
    values = ['{"test_data": "12", "event_timestamp": 1709251201067.9}',
              '{"test_data": 12.0, "event_timestamp": 1709251201000}',
              '{"test_data": 3}', 'not json']
    rows = decode_test_events(_messages(spark, values)).collect()
    assert [(r.test_data, r.event_timestamp) for r in rows] == [
        (12, dt.datetime(2024, 3, 1, 0, 0, 1, 67000)), (None, dt.datetime(2024, 3, 1, 0, 0, 1)),
        (3, None)]


def test_session_gap_of_exactly_five_minutes_continues(spark):
    values = [_trip("2020-10-01 10:00:00"), _trip("2020-10-01 10:05:00"),
              _trip("2020-10-01 10:10:01"), _trip("2020-10-01 10:10:01", pu="null")]
    got = sorted((tuple(r) for r in session_streaks(_messages(spark, values), delay=None).collect()),
                 key=lambda r: (r[2] is not None, r[0]))
    assert [g[2:] for g in got] == [(None, 75, 0), (74, 75, 2), (74, 75, 1)]
    assert got[1][0] == dt.datetime(2020, 10, 1, 10, 0) and got[1][1] == dt.datetime(2020, 10, 1, 10, 10)


def test_late_events_match_a_running_maximum(spark):
    times = [10, 12, 11, 30, 24, 26, 31, 5, 40, 35]
    rows = [("t", 0, i, i, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=s)) for i, s in enumerate(times)]
    df = spark.createDataFrame(rows, "topic string, topic_partition int, msg_offset long, "
                                     "msg_id long, ts timestamp")
    got = sorted(r.msg_offset for r in late_events(df, "ts", 5.0).collect())
    want, best = [], None
    for i, s in enumerate(times):
        if best is not None and s < best - 5:
            want.append(i)
        best = s if best is None else max(best, s)
    assert got == want
    small_blocks = watermark_at_arrival(df, "ts", 5.0, block=3).orderBy("msg_offset").collect()
    one_block = watermark_at_arrival(df, "ts", 5.0).orderBy("msg_offset").collect()
    assert [r.watermark for r in small_blocks] == [r.watermark for r in one_block]


def test_chunked_batch_sessions_equal_session_window(spark):
    from farebox.streaming.jobs import sessions_of_table
    # Events of one busy pair every 4 minutes across many one-hour chunks,
    # with breaks, plus a NULL pickup id; made up for the test.
    base = dt.datetime(2020, 10, 1)
    minutes = list(range(0, 400, 4)) + [410, 416, 421, 500, 505, 510, 600]
    rows = [(74, 75, base + dt.timedelta(minutes=m, seconds=(m * 7) % 50)) for m in minutes]
    rows += [(None, 75, base + dt.timedelta(minutes=m)) for m in (1, 3, 30)]
    rows += [(74, 75, base + dt.timedelta(minutes=4))]
    df = spark.createDataFrame(rows, "PULocationID int, DOLocationID int, ts timestamp")
    got = sessions_of_table(df, ["PULocationID", "DOLocationID"], "ts", "5 minutes",
                            "PULocationID", "n", chunk_seconds=600)
    want = (df.groupBy(F.session_window("ts", "5 minutes").alias("s"), "PULocationID", "DOLocationID")
              .agg(F.count("PULocationID").alias("n"))
              .select(F.col("s.start").alias("window_start"), F.col("s.end").alias("window_end"),
                      "PULocationID", "DOLocationID", "n"))
    key = lambda r: (r[0], r[2] is None, r[2] or 0)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, want.collect()), key=key)
