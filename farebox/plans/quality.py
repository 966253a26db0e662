"""Declarative data-quality tests over the models.

Each test returns its failing values with counts; ``run_quality_checks``
runs the whole suite into one report.  Every test aggregates first (to one
row per distinct value) and joins the zone lookup only to that small
result, so no test shuffles the trips more than once.  NULLs and codes out of
range are counted while the tested rows are written, without reading them again.
"""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans.models import ModelBuild
from farebox.sinks.tables import write_table

ACCEPTED_PAYMENT_TYPES = [1, 2, 3, 4, 5, 6]
TESTED_COLUMNS = ["tripid", "pickup_locationid", "dropoff_locationid", "payment_type"]


class QualityCheckError(RuntimeError):
    """Raised when a test of severity 'error' fails."""


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring more than once, with their counts."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("n_records")).filter(F.col("n_records") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def parent_keys(parent: DataFrame, field: str) -> DataFrame:
    """The distinct keys of a parent table."""
    return parent.select(F.col(field).alias("_key")).distinct()


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str,
                       keys: DataFrame | None = None) -> DataFrame:
    """Non-NULL values of ``column`` with no equal ``parent.field``, with row
    counts.  ``keys`` may pass in ``parent_keys`` computed once for several tests."""
    values = child.filter(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("failures"))
    keys = keys if keys is not None else parent_keys(parent, field)
    return values.join(keys, F.col(column).cast("bigint") == F.col("_key"), "left_anti")


def check_accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """Non-NULL values of ``column`` outside ``values``, with row counts."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(values))
              .groupBy(column).agg(F.count(F.lit(1)).alias("failures")))


# ---------------------------------------------------------------- the declared suite

#: NULL trip ids, and how many payment types occur that are not accepted.
STAGING_MEASURES = {
    "null_tripid": "count_if(tripid IS NULL)",
    "other_payment_type": "size(collect_set(CASE WHEN payment_type NOT IN "
                          f"({', '.join(map(str, ACCEPTED_PAYMENT_TYPES))}) THEN payment_type END))"}


def _tests(build: ModelBuild):
    """(model name, DataFrame, test, column, severity) of every declared test."""
    # The tested columns are stored once, so staging is deduplicated once per service.
    green, yellow = (write_table(df.select(*TESTED_COLUMNS), build.ws, name, measures=STAGING_MEASURES) for name, df in
                     (("tested_stg_green_trips", build.stg_green_trips()), ("tested_stg_yellow_trips", build.stg_yellow_trips())))
    out = []
    for name, df in (("stg_green_trips", green), ("stg_yellow_trips", yellow)):
        out += [(name, df, "unique", "tripid", "warn"),
                (name, df, "not_null", "tripid", "warn"),
                (name, df, "relationships", "pickup_locationid", "warn"),
                (name, df, "relationships", "dropoff_locationid",
                 "error" if name == "stg_green_trips" else "warn"),
                (name, df, "accepted_values", "payment_type", "warn")]
    out.append(("monthly_zone_revenue", build.monthly_zone_revenue(), "not_null",
                "revenue_monthly_total_amount", "error"))
    return out


MEASURED = {"not_null": "null", "accepted_values": "other"}


def _failures(build: ModelBuild, model: str, df: DataFrame, test: str, column: str,
              zone_keys: DataFrame) -> DataFrame:
    """One row, ``failures``, as the suite counts them."""
    if test in MEASURED:
        measured = build.ws.measured.get(f"tested_{model}") or build.ws.measured[model]
        return build.spark.range(1).select(F.lit(measured[f"{MEASURED[test]}_{column}"]).alias("failures"))
    if test == "unique":
        return check_unique(df, column).agg(F.count(F.lit(1)).alias("failures"))
    if test == "relationships":
        return check_relationship(df, column, build.inputs.taxi_zones, "locationid",
                                  keys=zone_keys).agg(
            F.coalesce(F.sum("failures"), F.lit(0)).cast("bigint").alias("failures"))
    raise ValueError(test)


def run_quality_checks(build: ModelBuild, raise_on_error: bool = False) -> DataFrame:
    """The eleven declared tests as one report: model, test, column_name,
    severity, failures and status ('pass', or the severity when failing).

    With ``raise_on_error`` a failing test of severity 'error' raises
    ``QualityCheckError`` after the report is computed.
    """
    parts = []
    zone_keys = parent_keys(build.inputs.taxi_zones, "locationid")
    for model, df, test, column, severity in _tests(build):
        f = _failures(build, model, df, test, column, zone_keys)
        parts.append(f.select(F.lit(model).alias("model"), F.lit(test).alias("test"),
                              F.lit(column).alias("column_name"), F.lit(severity).alias("severity"),
                              F.col("failures").cast("bigint").alias("failures")))
    report = reduce(DataFrame.unionByName, parts).withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity")))
    if raise_on_error:
        failing = report.filter(F.col("status") == "error").select("model", "column_name").collect()
        if failing:
            raise QualityCheckError(f"failing error-severity tests: {failing}")
    return report


# ---------------------------------------------------------------- jobs over an input folder

def run_check_unique_tripid(spark: SparkSession, root: str) -> DataFrame:
    """Trip ids occurring more than once in green or yellow staging."""
    b = ModelBuild(spark, root)
    parts = [check_unique(df, "tripid").select(F.lit(name).alias("model"), "tripid", "n_records")
             for name, df in (("stg_green_trips", b.stg_green_trips()),
                              ("stg_yellow_trips", b.stg_yellow_trips()))]
    return parts[0].unionByName(parts[1])


def run_check_not_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of staging trip ids and of the mart's monthly total."""
    b = ModelBuild(spark, root)
    tests = [("stg_green_trips", b.stg_green_trips(), "tripid"),
             ("stg_yellow_trips", b.stg_yellow_trips(), "tripid"),
             ("monthly_zone_revenue", b.monthly_zone_revenue(), "revenue_monthly_total_amount")]
    parts = [df.agg(F.count_if(F.col(c).isNull()).alias("failures"))
               .select(F.lit(m).alias("model"), F.lit(c).alias("column_name"), "failures")
             for m, df, c in tests]
    return reduce(DataFrame.unionByName, parts)


def run_check_zone_relationship(spark: SparkSession, root: str) -> DataFrame:
    """Staged location ids missing from the zone lookup, with row counts."""
    b = ModelBuild(spark, root)
    zones = b.inputs.taxi_zones
    keys = parent_keys(zones, "locationid")
    parts = []
    for name, df in (("stg_green_trips", b.stg_green_trips()), ("stg_yellow_trips", b.stg_yellow_trips())):
        for column in ("pickup_locationid", "dropoff_locationid"):
            parts.append(check_relationship(df, column, zones, "locationid", keys=keys).select(
                F.lit(name).alias("model"), F.lit(column).alias("column_name"),
                F.col(column).cast("int").alias("location_id"), "failures"))
    return reduce(DataFrame.unionByName, parts)


def run_check_payment_type_values(spark: SparkSession, root: str) -> DataFrame:
    """Staged payment codes outside 1 to 6, with row counts."""
    b = ModelBuild(spark, root)
    parts = [check_accepted_values(df, "payment_type", ACCEPTED_PAYMENT_TYPES).select(
        F.lit(name).alias("model"), F.col("payment_type").cast("int").alias("payment_type"), "failures")
        for name, df in (("stg_green_trips", b.stg_green_trips()),
                         ("stg_yellow_trips", b.stg_yellow_trips()))]
    return parts[0].unionByName(parts[1])


def run_quality_suite(spark: SparkSession, root: str) -> DataFrame:
    """Builds the models the suite needs, runs it and warns of failed tests of severity 'error'."""
    b = ModelBuild(spark, root)
    report = write_table(run_quality_checks(b), b.ws, "quality_report")
    warn_of_errors(report)
    return report


def warn_of_errors(report: DataFrame) -> None:
    """Warns of every failed test of severity 'error' in a suite's report."""
    errors = [f"{r.model}.{r.column_name} {r.test}: {r.failures}"
              for r in report.filter(F.col("status") == "error").collect()]
    if errors:
        warnings.warn("data tests of severity error failed: " + "; ".join(errors), stacklevel=3)


def run_build_all_models(spark: SparkSession, root: str) -> DataFrame:
    """The whole model build in dependency order, then the quality suite.

    Returns one row per model with its kind and row count; the suite's
    report is written beside the models as ``quality_report``.
    """
    b = ModelBuild(spark, root)
    built = b.build_all()
    report = write_table(run_quality_checks(b), b.ws, "quality_report")
    warn_of_errors(report)
    parts = [df.agg(F.count(F.lit(1)).alias("rows"))
               .select(F.lit(name).alias("model"), F.lit(b.kinds[name]).alias("kind"), "rows")
             for name, df in built.items()]
    return reduce(DataFrame.unionByName, parts)
