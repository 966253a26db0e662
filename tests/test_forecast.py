"""The demand forecast beats repeating earlier days, and knows nothing of the days it forecasts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from farebox.plans.demand import run_zone_demand_daily
from farebox.plans.forecast import compare_forecast, forecast_demand, run_zone_demand_forecast

START = dt.date(2021, 12, 4)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_is_closer_than_repeated_days(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if not os.path.isdir(root):
        pytest.skip(f"no tables {scale}")
    daily = run_zone_demand_daily(spark, root).select("day", "locationid", "trips").cache()
    compared, errors = compare_forecast(daily, START, 28)
    error = errors.first()
    assert error.forecast_error <= error.repeat_error
    assert compared.count() == 28 * daily.select("locationid").distinct().count()
    changed = daily.withColumn("trips", F.when(F.col("day") >= F.lit(START), 99).otherwise(F.col("trips")))
    rows = lambda df: sorted(map(tuple, df.select("day", "locationid", "forecast_trips").collect()))
    assert rows(forecast_demand(changed, START, 28)) == rows(compared)
    assert rows(run_zone_demand_forecast(spark, root)) == rows(compared)
    daily.unpersist()
