"""Questions to monthly CSV trip files where they lie.

The files of the chosen months become a view for SQL; no table is loaded.  A file with a
short row or a value that its column can't hold is left out whole and reported.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from farebox.operators.percentiles import ranked_percentiles
from farebox.plans.csv_folder import bind_fields, table_name, unpack_lines
from farebox.schemas import GREEN, YELLOW
from farebox.sources.tables import read_table, sql_over_view
from farebox.workspace import Workspace

SPEEDS = """
    SELECT service, weekday(pickup_datetime) + 1 AS weekday, hour(pickup_datetime) AS hour,
           CASE WHEN trip_distance > 0 AND dropoff_datetime > pickup_datetime
                THEN trip_distance * 3600 / timestampdiff(SECOND, pickup_datetime, dropoff_datetime) END AS mph
    FROM {trips}
"""


def files_of_months(files: DataFrame, months: list[tuple[int, int]] | None) -> DataFrame:
    """The files of yellow and green trips of ``months`` (all if None), by the month in their names.

    The filter is on the path alone, so the contents of other months are not read."""
    name = F.regexp_extract("file_path", r"(?:^|/)((?:yellow|green)_tripdata_\d{4}-\d{2})\.csv(?:\.gz)?$", 1)
    if months is None:
        return files.filter(name != "")
    return files.filter(F.substring(name, -7, 7).isin([f"{year:04d}-{month:02d}" for year, month in months]))


def trips_in_place(files: DataFrame) -> tuple[DataFrame, list[Row]]:
    """The trips of all sound files, and a row for each refused one: ``file_path``, and the
    ``line_no`` and ``line`` of its first bad line.

    Fields beyond the last column are ignored.  Of a file that is there both plain and
    gzipped, the gzipped one counts if both are sound."""
    paths = sorted(r.file_path for r in files.select("file_path").distinct().collect())
    lines = unpack_lines(files, paths)
    tables, refused = [], []
    for service in (YELLOW, GREEN):
        own = [i for i, path in enumerate(paths) if table_name(path).startswith(service.file_prefix)]
        rows = bind_fields(lines.filter(F.col("file_order").isin(own)), service, more_fields=True)
        bad = {r.file_order: r.first for r in rows.filter("is_bad").groupBy("file_order").agg(
            F.min(F.struct("line_no", "line")).alias("first")).collect()}
        refused += [Row(file_path=paths[i], line_no=bad[i].line_no, line=bad[i].line) for i in sorted(bad)]
        sound = {paths[i]: i for i in own if i not in bad}
        chosen = [i for path, i in sound.items() if path + ".gz" not in sound]
        tables.append(rows.filter(F.col("file_order").isin(chosen)).select(
            F.lit(service.name).alias("service"), F.col(service.pickup).alias("pickup_datetime"),
            F.col(service.dropoff).alias("dropoff_datetime"),
            *[c for c in service.column_names if c not in (service.pickup, service.dropoff)]))
    return tables[0].unionByName(tables[1], allowMissingColumns=True), refused


def trips_by_weekday_hour(trips: DataFrame, ws: Workspace) -> DataFrame:
    """Trips and the exact median speed by service, weekday (1 is Monday) and hour of the pickup.

    The speed is in miles an hour, over trips with a positive distance and duration."""
    keys = ["service", "weekday", "hour"]
    view = ws.table("trips_in_place")
    sql_over_view(trips, view, SPEEDS.format(trips=view)).write.parquet(ws.path("speeds"))
    speeds = trips.sparkSession.read.parquet(ws.path("speeds"))
    medians = ranked_percentiles(speeds, keys, "mph", ["0.5"], ws).select(*keys, F.col("percentiles")[0].alias("median_mph"))
    return speeds.groupBy(*keys).agg(F.count("*").alias("trips")).join(medians, keys, "left")


def run_trips_by_weekday_hour(spark: SparkSession, root: str, months: list[tuple[int, int]] | None = None) -> DataFrame:
    """Trips and typical speed by weekday and hour; warns of refused files."""
    trips, refused = trips_in_place(files_of_months(read_table(spark, root, "trip_csv_files"), months))
    if refused:
        warnings.warn("refused files: " + "; ".join(f"{r.file_path} line {r.line_no}: {r.line}" for r in refused))
    return trips_by_weekday_hour(trips, Workspace(spark, "csv-in-place"))
