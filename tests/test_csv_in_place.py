"""CSV files with drifting types, and questions to files where they lie, against plain Python."""

import csv
import datetime as dt
import gzip
import re
import statistics

import pytest

from farebox.plans.csv_in_place import files_of_months, run_trips_by_weekday_hour, trips_in_place
from farebox.schemas import GREEN, YELLOW

SCHEMA = "file_path string, content binary"


def _lines(row):
    data = gzip.decompress(row.content) if row.file_path.endswith(".gz") else row.content
    return [line.rstrip("\r") for line in data.decode("utf-8-sig", "replace").split("\n")]


def _is(kind, text):
    if kind == "bigint":
        return bool(re.fullmatch("[+-]?[0-9]+", text)) and -2**63 <= int(text) < 2**63
    if kind == "double":
        return bool(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text))
    if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text):
        return False
    try:
        return bool(dt.datetime.fromisoformat(text))
    except ValueError:
        return False


def _type(values):
    return next((k for k in ("bigint", "double", "timestamp") if values and all(_is(k, v) for v in values)), "string")


def _plain_schema(files):
    found = {}
    for row in files:
        names, *lines = [line.split(",") for line in _lines(row)]
        for fields in lines:
            if len(fields) == len(names):
                for name, value in zip(names, fields):
                    key = row.file_path.rsplit("/", 1)[-1].split("_")[0], name.lower()
                    found.setdefault(key, {}).setdefault(row.file_path, []).append(value)
    result = set()
    for key, by_file in found.items():
        present = {path: [v for v in values if v] for path, values in by_file.items()}
        kind = _type([v for values in present.values() for v in values])
        missing = sum(v == "" for values in by_file.values() for v in values)
        result.add((*key, kind, missing, sum(bool(v) and _type(v) != kind for v in present.values())))
    return result


def test_weekday_hours_match_plain_python(spark, sf001):
    _, refused = trips_in_place(spark.read.parquet(f"{sf001}/trip_csv_files.parquet"))
    refused = {r.file_path for r in refused}
    files = {r.file_path: r for r in spark.read.parquet(f"{sf001}/trip_csv_files.parquet").collect()}
    speeds, sound = {}, set()
    for path, row in files.items():
        service = GREEN if "/green_" in path else YELLOW
        rows = [fields for fields in csv.reader(line for line in _lines(row)[1:] if line)]
        if path in refused:
            continue
        assert all(len(fields) >= len(service.columns) for fields in rows)
        sound.add(path)
        if path + ".gz" in files and path + ".gz" not in refused:
            continue
        distance = service.column_names.index("trip_distance")
        for fields in rows:
            start, end = map(dt.datetime.fromisoformat, fields[1:3])
            own = speeds.setdefault((service.name, start.isoweekday(), start.hour), [])
            miles, seconds = float(fields[distance] or 0), (end - start).total_seconds()
            own.append(miles * 3600 / seconds if miles > 0 and seconds > 0 else None)
    assert refused and len(sound) + len(refused) == len(files)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in run_trips_by_weekday_hour(spark, sf001).collect()}
    assert got.keys() == speeds.keys()
    for key, own in speeds.items():
        moving = [v for v in own if v is not None]
        assert got[key][0] == len(own)
        assert (got[key][1] is None) == (not moving)
        assert not moving or abs(got[key][1] - statistics.median(moving)) < 1e-9 * max(1, got[key][1])


def test_only_chosen_months_and_their_refusals(spark):
    # Made-up trips; the second file has a short row, the third one field too many.
    line = "1,2019-01-05 10:00:00,2019-01-05 11:00:00,1,2.5,1,N,74,75,1,10,0,0.5,0,0,0.3,11,"
    text = lambda *lines: "\n".join(["header", *lines]).encode()
    files = spark.createDataFrame([
        ("yellow_tripdata_2019-01.csv", text(line, line)), ("yellow_tripdata_2019-02.csv", text(line, "1,2")),
        ("a/yellow_tripdata_2019-03.csv", text(line + ",more")), ("a/yellow_tripdata_2019-03.csv.gz", gzip.compress(text(line, line))),
        ("notes_2019-01.csv", b"x")], SCHEMA)
    trips, refused = trips_in_place(files_of_months(files, None))
    assert trips.count() == 4 and [(r.file_path, r.line_no, r.line) for r in refused] == [("yellow_tripdata_2019-02.csv", 3, "1,2")]
    trips, refused = trips_in_place(files_of_months(files, [(2019, 1)]))
    assert trips.count() == 2 and not refused
