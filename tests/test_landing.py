"""Landed CSV lines: field counts, UTF-8 checks and tolerant parsing on
hand-made lines, including a byte-order mark, invalid bytes, quoted commas,
blank lines and cut-off rows."""

import datetime as dt

from farebox.plans.landing_checks import (
    count_rows_per_file, data_lines, find_invalid_utf8, find_ragged_rows, parse_landing_tolerant,
)
from farebox.plans.fhv_landing import build_traveltime
from farebox.workspace import Workspace

HEADER = (b"dispatching_base_num,pickup_datetime,dropoff_datetime,PUlocationID,DOlocationID,"
          b"SR_Flag,Affiliated_base_number")


def _lines(spark):
    # Made-up landed lines for the test, corrupted on purpose.
    a = [
        b"\xef\xbb\xbf" + HEADER,
        b"B00001,2019-01-01 00:01:00,2019-01-01 00:10:00,1,2,,B00001",
        b"",                                                             # blank
        b'"B0,02",2019-01-01 00:02:00,2019-01-01 00:12:00,3,4,1,B00002',  # quoted comma
        b"B00003,2019-01-01 00:03:00,2019-01-01 00:13:00,5,6,,B00003,extra",  # long
        b"B0000\xff4,2019-01-01 00:04:00,,7,8,,Caf\xe9",                   # invalid bytes
        b"B00005,2019-01-01 00:05:00,2019-01",                            # cut off: short
    ]
    b = [HEADER, b"B00006,2019-02-01 00:00:00,not a time,,,,"]
    rows = [("f/a.csv", i + 1, v) for i, v in enumerate(a)] + [("f/b.csv", i + 1, v) for i, v in enumerate(b)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line binary")


def test_ragged_rows(spark):
    got = sorted(tuple(r) for r in find_ragged_rows(_lines(spark)).collect())
    assert got == [("f/a.csv", 5, 8, "long"), ("f/a.csv", 7, 3, "short")]


def test_invalid_utf8_first_line(spark):
    got = [tuple(r) for r in find_invalid_utf8(_lines(spark)).collect()]
    assert got == [("f/a.csv", 6)]


def test_rows_per_file_and_total(spark):
    got = {r.file_name: (r.rows, r.matches_expected)
           for r in count_rows_per_file(_lines(spark), expected=5).collect()}
    assert got == {"f/a.csv": (4, None), "f/b.csv": (1, None), None: (5, True)}


def test_tolerant_parse(spark):
    rows = {r.line_no if r.file_name == "f/a.csv" else -r.line_no: r
            for r in parse_landing_tolerant(_lines(spark)).collect()}
    assert sorted(rows) == [-2, 2, 4, 6]
    assert rows[4].dispatching_base_num == "B0,02" and rows[4].sr_flag == "1"
    assert rows[6].dispatching_base_num == "B00004" and rows[6].affiliated_base_number == "Caf"
    assert rows[6].dropoff_datetime is None and rows[2].sr_flag is None
    assert rows[2].pickup_datetime == dt.datetime(2019, 1, 1, 0, 1)
    assert rows[-2].dropoff_datetime is None and rows[-2].pulocationid is None


def test_read_lines_numbers_every_line(spark, tmp_path):
    # Made-up file content for the test: a byte-order mark, CRLF endings,
    # a Latin-1 byte and a last line without a line break.
    data = b"\xef\xbb\xbfh1,h2\r\na,1\r\n\r\nb,\xe9\nc,3"
    p = tmp_path / "fhv_tripdata_2019-01.csv"
    p.write_bytes(data)
    from farebox.sources.landing import read_lines
    got = [(r.line_no, bytes(r.line)) for r in read_lines(spark, str(p)).orderBy("line_no").collect()]
    # The reader drops a leading byte-order mark; every other byte is kept.
    assert got == [(1, b"h1,h2"), (2, b"a,1"), (3, b""), (4, b"b,\xe9"), (5, b"c,3")]


def test_read_lines_across_many_splits(spark, tmp_path):
    lines = [f"B{i:05d},2019-01-01 00:00:00,,{i % 7},,," for i in range(500)]
    p = tmp_path / "big.csv"
    p.write_text("\n".join(lines) + "\n")
    from farebox.sources.landing import read_lines
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        df = read_lines(spark, str(p))
        got = [(r.line_no, bytes(r.line).decode()) for r in df.orderBy("line_no").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(i + 1, s) for i, s in enumerate(lines)]


def test_unusable_lines_are_set_aside_with_their_reason(spark):
    lines = _lines(spark).union(spark.createDataFrame(
        [("f/b.csv", 3, b"B00007,no time,2019-02-01 00:00:00,1,2,,")], "file_name string, line_no long, line binary"))
    zones = spark.createDataFrame([(i, "A", f"Z{i}") for i in range(1, 9)], "locationid long, borough string, zone string")
    tables = build_traveltime(lines, zones, Workspace(spark, "t-landing"))
    aside = sorted((r.file_name, r.line_no, r.reason) for r in tables["fhv_lines_aside"].collect())
    assert aside == [("f/a.csv", 5, "too many fields"), ("f/a.csv", 7, "too few fields"), ("f/b.csv", 3, "no pickup time")]
    assert tables["fhv_trips"].count() + len(aside) == data_lines(lines).count()
    mart = {(r.pickup_zone, r.dropoff_zone): r.trip_duration_p90 for r in tables["fhv_zone_traveltime_p90"].collect()}
    assert mart == {("Z1", "Z2"): 540.0, ("Z3", "Z4"): 600.0, ("Z7", "Z8"): None}
