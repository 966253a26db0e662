"""From landed for-hire CSV lines to the travel-time mart, with broken lines set aside for repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans.landing_checks import data_lines
from farebox.plans.models import dim_fhv_trips, fhv_zone_traveltime_p90, stage_fhv
from farebox.sinks.tables import write_table
from farebox.sources.landing import FHV_LANDING_FIELDS, fhv_rows, parse_fields
from farebox.sources.tables import Inputs
from farebox.workspace import Workspace


def judged_lines(lines: DataFrame) -> DataFrame:
    """Every line that is neither a header nor blank, with its typed fields and
    ``reason``: why it cannot be used, NULL for a good line."""
    width = len(FHV_LANDING_FIELDS)
    typed = data_lines(lines).select(
        "file_name", "line_no", "line", "fields", *fhv_rows(parse_fields(F.col("text"), FHV_LANDING_FIELDS)))
    return typed.withColumn("reason", F.when(F.col("fields") < width, "too few fields")
                            .when(F.col("fields") > width, "too many fields")
                            .when(F.col("pickup_datetime").isNull(), "no pickup time"))


def build_traveltime(lines: DataFrame, zones: DataFrame, ws: Workspace) -> dict[str, DataFrame]:
    """Writes three tables from landed lines and returns them by name.

    ``fhv_trips`` holds the typed trips, ``fhv_lines_aside`` the bytes of every
    unusable line with its file, line number and reason, and
    ``fhv_zone_traveltime_p90`` the mart over the trips.
    """
    judged = judged_lines(lines)
    trips = write_table(judged.where("reason is null").select("file_name", "line_no", *FHV_LANDING_FIELDS),
                        ws, "fhv_trips")
    aside = write_table(judged.where("reason is not null").select("file_name", "line_no", "reason", "line"),
                        ws, "fhv_lines_aside")
    mart = write_table(fhv_zone_traveltime_p90(dim_fhv_trips(stage_fhv(trips), zones)), ws, "fhv_zone_traveltime_p90")
    return {"fhv_trips": trips, "fhv_lines_aside": aside, "fhv_zone_traveltime_p90": mart}


def run_fhv_traveltime_from_landing(spark: SparkSession, root: str) -> DataFrame:
    """The for-hire travel-time mart built from the lines of landed files."""
    i = Inputs(spark, root)
    tables = build_traveltime(i.landing_lines, i.taxi_zones, Workspace(spark, "fhv-landing"))
    return tables["fhv_zone_traveltime_p90"]
