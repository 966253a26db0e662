"""Checks and tolerant parsing of landed CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources.landing import (
    FHV_LANDING_FIELDS, decoded_text, fhv_rows, field_count, is_valid_utf8, parse_fields, with_layout,
)
from farebox.sources.tables import Inputs


def count_rows_per_file(lines: DataFrame, expected: int | None = None) -> DataFrame:
    """Parsed data rows per file and in total (the row with file_name NULL).

    A data line counts unless it is blank or has more fields than the
    header; a short line counts.  With ``expected``, the total row says
    whether the total matches it.
    """
    t = with_layout(lines)
    kept = (F.col("line_no") > 1) & ~F.col("blank") & (F.col("fields") <= F.col("width"))
    report = t.rollup("file_name").agg(F.count_if(kept).alias("rows"))
    match = (F.lit(None).cast("boolean") if expected is None
             else F.when(F.col("file_name").isNull(), F.col("rows") == F.lit(expected)))
    return report.withColumn("matches_expected", match)


def find_invalid_utf8(lines: DataFrame) -> DataFrame:
    """Per file with an invalid line, the smallest line number that is not valid UTF-8."""
    return (lines.filter(~is_valid_utf8("line")).groupBy("file_name")
                 .agg(F.min("line_no").alias("first_invalid_line")))


def find_ragged_rows(lines: DataFrame) -> DataFrame:
    """Data lines whose field count differs from their file's header."""
    t = with_layout(lines)
    bad = t.filter((F.col("line_no") > 1) & ~F.col("blank") & (F.col("fields") != F.col("width")))
    return bad.select("file_name", "line_no", F.col("fields").cast("int").alias("fields"),
                      F.when(F.col("fields") < F.col("width"), "short").otherwise("long").alias("kind"))


def data_lines(lines: DataFrame) -> DataFrame:
    """The lines that are neither headers nor blank, with their decoded ``text``
    and number of ``fields``."""
    t = lines.filter(F.col("line_no") > 1).withColumn("text", decoded_text("line"))
    return t.filter(F.length(F.trim("text")) > 0).withColumn("fields", field_count(F.col("text")))


def parse_landing_tolerant(lines: DataFrame) -> DataFrame:
    """Typed for-hire rows from landed lines: invalid bytes dropped, the header,
    blank lines and lines without exactly seven fields skipped."""
    t = data_lines(lines).filter(F.col("fields") == len(FHV_LANDING_FIELDS))
    fields = parse_fields(F.col("text"), FHV_LANDING_FIELDS)
    return t.select("file_name", "line_no", *fhv_rows(fields))


def run_count_rows_per_file(spark: SparkSession, root: str, expected: int | None = None) -> DataFrame:
    """Tolerantly parsed data rows of every landed file, and their total."""
    return count_rows_per_file(Inputs(spark, root).landing_lines, expected)


def run_find_invalid_utf8(spark: SparkSession, root: str) -> DataFrame:
    """First line that is not valid UTF-8 in every landed file that has one."""
    return find_invalid_utf8(Inputs(spark, root).landing_lines)


def run_find_ragged_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines with fewer or more fields than their file's header."""
    return find_ragged_rows(Inputs(spark, root).landing_lines)


def run_parse_landing_tolerant(spark: SparkSession, root: str) -> DataFrame:
    """Typed for-hire rows from every landed file, skipping malformed lines."""
    return parse_landing_tolerant(Inputs(spark, root).landing_lines)
