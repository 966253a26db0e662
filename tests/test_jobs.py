"""Layouts, exports and job-level properties that reference SQL cannot state."""

import datetime as dt
import glob
import os

from farebox.plans import analytics, models, quality
from farebox.sources.tables import Inputs


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_dev_limit_is_a_subset_of_staging(spark, sf001):
    full = models.run_stg_green_trips(spark, sf001)
    capped = models.run_dev_limit_staging(spark, sf001)
    assert capped.count() == min(100, full.count())
    assert capped.select("tripid").distinct().count() == capped.count()
    assert capped.exceptAll(full).count() == 0


def test_quality_report_agrees_with_the_single_tests(spark, sf001):
    report = {(r.model, r.test, r.column_name): r for r in quality.run_quality_suite(spark, sf001).collect()}
    assert len(report) == 11
    payments = quality.run_check_payment_type_values(spark, sf001).collect()
    for model in ("stg_green_trips", "stg_yellow_trips"):
        distinct_bad = len([p for p in payments if p.model == model])
        assert report[(model, "accepted_values", "payment_type")].failures == distinct_bad
    rel = quality.run_check_zone_relationship(spark, sf001).collect()
    for (model, test, column), r in report.items():
        if test == "relationships":
            assert r.failures == sum(x.failures for x in rel if x.model == model and x.column_name == column)
        assert r.status == ("pass" if r.failures == 0 else r.severity)
    assert report[("stg_green_trips", "relationships", "dropoff_locationid")].severity == "error"


def test_zoned_local_day_brute_force(spark, sf001):
    from zoneinfo import ZoneInfo
    yellow = Inputs(spark, sf001).yellow_trips
    day = dt.date(2020, 10, 15)
    got = analytics.trips_on_local_day(yellow, day, "Europe/Berlin").first().trips
    berlin = ZoneInfo("Europe/Berlin")
    want = sum(1 for r in yellow.select("tpep_pickup_datetime").collect()
               if r[0].replace(tzinfo=dt.timezone.utc).astimezone(berlin).date() == day)
    assert got == want
