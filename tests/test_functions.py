import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from farebox.functions import (
    duration_hours, duration_seconds, from_epoch_millis, growth_ratio, local_date, money,
    payment_description, row_hash_full, row_hash_route, safe_int, strict_int_text, surrogate_key,
    ts_text,
)


def test_payment_description_covers_codes_and_others(spark):
    df = spark.createDataFrame([(i,) for i in [1, 2, 3, 4, 5, 6, 0, 7, None]], "p int")
    got = [r[0] for r in df.select(payment_description("p")).collect()]
    assert got == ["Credit card", "Cash", "No charge", "Dispute", "Unknown", "Voided trip",
                   "EMPTY", "EMPTY", "EMPTY"]


def test_integer_casts(spark):
    df = spark.createDataFrame([("74",), ("74.0",), ("",), (None,), ("-3",), ("x1",)], "s string")
    rows = df.select(safe_int("s").alias("a"), strict_int_text("s").alias("b")).collect()
    assert [r.a for r in rows] == [74, None, None, None, -3, None]
    assert [r.b for r in rows] == [74, None, None, None, -3, None]


def test_money_rounds_to_two_places(spark):
    df = spark.createDataFrame([(12.0,), (0.125,), (-2.5,), (None,)], "x double")
    got = [r[0] for r in df.select(money("x")).collect()]
    assert got == [Decimal("12.00"), Decimal("0.13"), Decimal("-2.50"), None]


def test_row_hashes_render_numbers_and_times(spark):
    import hashlib
    row = ("2", dt.datetime(2019, 1, 1, 0, 5, 7), dt.datetime(2019, 1, 1, 0, 9, 0), "74", None,
           12.0, 0.81)
    df = spark.createDataFrame([row], "VendorID string, p timestamp_ntz, d timestamp_ntz, "
                                      "PULocationID string, DOLocationID string, fare_amount double, "
                                      "trip_distance double")
    text = "22019-01-01 00:05:072019-01-01 00:09:007412.00.81"
    full = df.select(row_hash_full(df, "VendorID", "p", "d")).first()[0]
    assert full == hashlib.md5(text.encode()).hexdigest()
    route = df.select(row_hash_route(df, "VendorID", "p", "d")).first()[0]
    assert bytes(route) == hashlib.md5(b"22019-01-01 00:05:072019-01-01 00:09:0074").digest()


def test_surrogate_key_joins_with_dash(spark):
    import hashlib
    df = spark.createDataFrame([("1", "2019-01-01 00:00:00")], "a string, b string")
    got = df.select(surrogate_key("a", "b")).first()[0]
    assert got == hashlib.md5(b"1-2019-01-01 00:00:00").hexdigest()


def test_epoch_millis_truncate_toward_zero(spark):
    df = spark.createDataFrame([("1709251201067.923",), ("1709251201067",), (None,)], "m string")
    got = [r[0] for r in df.select(from_epoch_millis("m")).collect()]
    assert got[0] == dt.datetime(2024, 3, 1, 0, 0, 1, 67000)
    assert got[1] == got[0] and got[2] is None


def test_local_date_shifts_utc_into_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 10, 14, 22, 30),)], "t timestamp_ntz")
    r = df.select(local_date("t", "Europe/Berlin").alias("z"), local_date("t", None).alias("n")).first()
    assert r.z == dt.date(2024, 10, 15) and r.n == dt.date(2024, 10, 14)


def test_durations_keep_negative_values(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 1, 1), dt.datetime(2020, 1, 1, 0, 30))],
                               "a timestamp_ntz, b timestamp_ntz")
    r = df.select(duration_seconds("a", "b").alias("s"), duration_hours("a", "b").alias("h")).first()
    assert r.s == -1800 and r.h == -0.5


def test_growth_ratio_without_base_is_zero(spark):
    df = spark.createDataFrame([(Decimal("110.00"), Decimal("100.00")), (Decimal("5.00"), None),
                                (Decimal("5.00"), Decimal("0.00"))], "c decimal(18,2), p decimal(18,2)")
    got = [r[0] for r in df.select(growth_ratio("c", "p")).collect()]
    assert abs(got[0] - 0.1) < 1e-12 and got[1:] == [0.0, 0.0]


def test_no_python_udfs_in_plans(spark, sf001):
    from farebox.plans import analytics
    plan = analytics.run_describe_green_numeric(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None


def test_row_ids_do_not_depend_on_the_session_time_zone(spark):
    # A wall-clock time inside the spring-forward gap of New York; made up for the test.
    df = spark.createDataFrame([("1", dt.datetime(2019, 3, 10, 2, 30), dt.datetime(2019, 3, 10, 2, 45),
                                 "74", "75", 5.0, 1.0)],
                               "VendorID string, p timestamp_ntz, d timestamp_ntz, PULocationID string, "
                               "DOLocationID string, fare_amount double, trip_distance double")
    ids = []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            ids.append(df.select(row_hash_full(df, "VendorID", "p", "d"),
                                 surrogate_key("VendorID", ts_text("p"))).first())
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert ids[0] == ids[1]
