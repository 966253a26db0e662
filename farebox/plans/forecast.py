"""Forecasts of the daily trips of every pickup zone, and how good they are.

A day is expected to bring what the same weekday brought on average over the last
weeks.  To show how close that comes, the last days known are forecast as if they lay
ahead, beside the plain guess that each day repeats the one a horizon earlier.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans.demand import run_zone_demand_daily
from farebox.workspace import Workspace

log = logging.getLogger(__name__)

#: Weeks that a weekday's mean covers.
WEEKS = 8


def forecast_demand(daily: DataFrame, start: dt.date, horizon: int) -> DataFrame:
    """``day``, ``locationid`` and ``forecast_trips`` for ``horizon`` days from ``start`` on.

    ``daily`` holds ``day``, ``locationid`` and ``trips``; only its rows before ``start`` count.
    A zone without any forecasts 0."""
    last = start + dt.timedelta(days=horizon - 1)
    known = daily.where((F.col("day") < F.lit(start)) & (F.col("day") >= F.lit(start - dt.timedelta(weeks=WEEKS))))
    usual = known.groupBy("locationid", F.weekday("day").alias("weekday")).agg(F.avg("trips").alias("usual"))
    days = daily.select("locationid").distinct().select("locationid", F.explode(F.sequence(F.lit(start), F.lit(last))).alias("day"))
    return (days.withColumn("weekday", F.weekday("day")).join(usual, ["locationid", "weekday"], "left")
            .select("day", "locationid", F.coalesce("usual", F.lit(0.0)).alias("forecast_trips")))


def compare_forecast(daily: DataFrame, start: dt.date, horizon: int) -> tuple[DataFrame, DataFrame]:
    """The known days from ``start`` on beside their forecast, and one row of squared errors:
    ``forecast_error`` and ``repeat_error``, that of repeating the day a horizon earlier."""
    compared = daily.select("day", "locationid", "trips").join(forecast_demand(daily, start, horizon), ["day", "locationid"])
    before = daily.select(F.date_add("day", horizon).alias("day"), "locationid", F.col("trips").alias("repeated"))
    errors = compared.join(before, ["day", "locationid"], "left").agg(
        F.sum(F.pow(F.col("forecast_trips") - F.col("trips"), 2)).alias("forecast_error"),
        F.sum(F.pow(F.coalesce("repeated", F.lit(0)) - F.col("trips"), 2)).alias("repeat_error"))
    return compared, errors


def run_zone_demand_forecast(spark: SparkSession, root: str, first: str = "2019-01-01", last: str = "2021-12-31",
                             horizon: int = 28) -> DataFrame:
    """Stores the forecast for the days after the period and returns the one for its last days."""
    ws = Workspace(spark, "demand-forecast")
    run_zone_demand_daily(spark, root, first, last).select("day", "locationid", "trips").write.parquet(ws.path("daily"))
    daily = spark.read.parquet(ws.path("daily"))
    after = dt.date.fromisoformat(last) + dt.timedelta(days=1)
    forecast_demand(daily, after, horizon).write.parquet(ws.path("forecast"))
    compared, errors = compare_forecast(daily, after - dt.timedelta(days=horizon), horizon)
    errors.write.parquet(ws.path("errors"))
    error = spark.read.parquet(ws.path("errors")).first()
    log.info("squared error of the forecast %s, of repeating earlier days %s", error.forecast_error, error.repeat_error)
    return compared
