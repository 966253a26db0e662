"""The physical plans read only what they need and keep work distributed."""

from farebox.plans import analytics, models, quality
from farebox.sources.tables import Inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filters_reach_the_scan(spark, sf001):
    plan = _plan(analytics.distance_bands(Inputs(spark, sf001).green_trips))
    assert "PushedFilters: [IsNotNull(lpep_pickup_datetime), IsNotNull(lpep_dropoff_datetime), GreaterThanOrEqual" in plan
    assert "ReadSchema: struct<lpep_pickup_datetime:timestamp_ntz,lpep_dropoff_datetime:timestamp_ntz,trip_distance:double>" in plan


def test_zoned_day_keeps_a_pushed_range(spark, sf001):
    plan = _plan(analytics.trips_on_local_day(Inputs(spark, sf001).yellow_trips, "2020-10-15",
                                              "Europe/Berlin"))
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2020-10-14T00:00)" in plan


def test_zone_questions_aggregate_before_a_broadcast_join(spark, sf001):
    i = Inputs(spark, sf001)
    plan = _plan(analytics.least_frequent_pickup_zones(i.yellow_trips, i.taxi_zones))
    assert "BroadcastHashJoin" in plan and "TakeOrderedAndProject" in plan
    join_at = plan.index("BroadcastHashJoin")
    assert "partial_count(1)" in plan[join_at:]


def test_fact_joins_zones_without_shuffling_trips_for_them(spark, sf001):
    b = models.ModelBuild(spark, sf001)
    fact = models.fact_trips(b.stg_green_trips(), b.stg_yellow_trips(), b.dim_zones())
    plan = _plan(fact)
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_marts_use_exact_percentiles(spark, sf001):
    fact = models.ModelBuild(spark, sf001).fact_trips()
    plan = _plan(models.monthly_fare_percentiles(fact))
    assert "percentile(" in plan and "approx" not in plan.lower()
    assert "partial_percentile" in plan


def test_null_and_value_tests_need_no_second_scan(spark, sf0001):
    build = models.ModelBuild(spark, sf0001)
    plan = _plan(quality.run_quality_checks(build))
    assert "tripid:" in plan and "payment_type:" not in plan and "revenue_monthly_total_amount:" not in plan
    measured = build.ws.measured
    codes = build.stg_green_trips().select("payment_type").distinct().collect()
    assert measured["tested_stg_green_trips"] == {
        "null_tripid": 0, "other_payment_type": len({r[0] for r in codes} - {None, 1, 2, 3, 4, 5, 6})}
    assert measured["monthly_zone_revenue"]["null_revenue_monthly_total_amount"] == build.monthly_zone_revenue().filter(
        "revenue_monthly_total_amount is null").count()
