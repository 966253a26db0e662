"""Loading: a reload adds nothing, repeats inside a file stay, a backfill
stores what month-by-month loads store, and the route hash ignores fares."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import Row
from pyspark.sql import functions as F

from farebox.plans import ingest
from farebox.plans.ingest import Loader, earliest_file_rows, month_range, rows_to_insert, stamp_lineage
from farebox.schemas import YELLOW
from farebox.sinks.tables import write_table
from farebox.workspace import Workspace


def _trip(vendor, day, minute, fare, month_file, pu="74", do="75"):
    t = dt.datetime(2019, 1, day, 10, minute)
    values = dict.fromkeys(YELLOW.column_names)
    values.update(VendorID=vendor, tpep_pickup_datetime=t,
                  tpep_dropoff_datetime=t + dt.timedelta(minutes=9), PULocationID=pu, DOLocationID=do,
                  fare_amount=fare, trip_distance=1.5, total_amount=fare)
    values["source_file"] = month_file
    return Row(**values)


def _trips(spark):
    # Made-up trips for the test, with the dirt of real monthly files.
    jan, feb, mar = (YELLOW.file_name(2019, m) for m in (1, 2, 3))
    rows = [
        _trip("1", 5, 0, 10.0, jan), _trip("1", 5, 0, 10.0, jan),      # repeated inside a file
        _trip(None, 6, 0, 7.0, jan),                                     # no vendor, still loaded
        _trip("2", 7, 0, 12.0, jan, pu=None),                            # NULL location
        _trip("1", 5, 0, 10.0, feb),                                     # same trip in the next file
        _trip("2", 7, 0, 12.5, feb, pu=None),                            # corrected fare: a new hash
        _trip("2", 8, 1, 3.0, feb), _trip("2", 8, 1, 3.0, mar),
        _trip("1", 9, 2, 4.0, mar),
    ]
    schema = YELLOW.schema.add("source_file", "string")
    return spark.createDataFrame(rows, schema)


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_month_range_crosses_years():
    assert month_range((2019, 11), (2020, 2)) == [(2019, 11), (2019, 12), (2020, 1), (2020, 2)]


def test_reload_adds_nothing_and_repeats_stay(spark):
    trips = _trips(spark)
    loader = Loader(spark, YELLOW, Workspace(spark, "t-reload"))
    loader.load_month(trips, 2019, 1)
    first = loader.stored().count()
    loader.load_month(trips, 2019, 1)
    assert first == 4 and loader.stored().count() == first


def test_backfill_equals_month_by_month(spark):
    trips = _trips(spark)
    one = Loader(spark, YELLOW, Workspace(spark, "t-seq"))
    for y, m in month_range((2019, 1), (2019, 3)):
        one.load_month(trips, y, m)
    other = Loader(spark, YELLOW, Workspace(spark, "t-backfill"))
    other.backfill(trips, (2019, 1), (2019, 3))
    assert _rows(one.stored()) == _rows(other.stored())
    other.backfill(trips, (2019, 1), (2019, 3))
    assert other.stored().count() == one.stored().count() == 7


def test_backfill_reads_only_its_months(spark):
    trips = _trips(spark)
    loader = Loader(spark, YELLOW, Workspace(spark, "t-range"))
    loader.backfill(trips, (2019, 2), (2019, 2))
    assert {r.filename for r in loader.stored().collect()} == {YELLOW.file_name(2019, 2)}


def test_route_hash_ignores_a_corrected_fare(spark):
    trips = _trips(spark)
    loader = Loader(spark, YELLOW, Workspace(spark, "t-route"), hash_kind="route")
    loader.load_month(trips, 2019, 1)
    loader.load_month(trips, 2019, 2)
    stored = loader.stored()
    assert dict(stored.dtypes)["unique_row_id"] == "binary"
    assert dict(stored.dtypes)["fare_amount"] == "decimal(18,2)"
    # February adds only the trip on the 8th; the fare correction keeps its id.
    assert stored.count() == 5


def test_earliest_file_rows_brute_force(spark):
    trips = _trips(spark)
    stamped = stamp_lineage(trips, YELLOW)
    got = _rows(earliest_file_rows(stamped))
    rows = stamped.collect()
    first = {}
    for r in rows:
        first[r.unique_row_id] = min(first.get(r.unique_row_id, r.filename), r.filename)
    want = sorted(tuple(str(v) for v in r) for r in rows if r.filename == first[r.unique_row_id])
    assert got == want


def test_bucketed_history_is_not_shuffled(spark):
    trips = _trips(spark)
    plain, bucketed = (Loader(spark, YELLOW, Workspace(spark, "t-buckets"), buckets=n) for n in (None, 4))
    for loader in (plain, bucketed):
        for month in (1, 2, 3, 2):
            loader.load_month(trips, 2019, month)
    assert _rows(bucketed.stored()) == _rows(plain.stored())
    batch = spark.table(plain.table).filter("fare_amount > 0")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for loader, shuffles in ((plain, 2), (bucketed, 1)):
            new = rows_to_insert(spark, loader.table, batch.select(*spark.table(loader.table).columns),
                                 prune_on="pickup_month", buckets=loader.buckets)
            plan = new._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning(unique_row_id") == shuffles
            assert new.count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def _exchanged(df) -> list[str]:
    """The lines of the plan that move rows to other tasks by a hash."""
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
            if "Exchange hashpartitioning" in line]


def test_a_month_with_few_old_trips_does_not_move_the_history(spark):
    trips = _trips(spark)
    loader = Loader(spark, YELLOW, Workspace(spark, "t-few"))
    loader.load_month(trips, 2019, 1)
    stored = spark.table(loader.table)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")  # every table counts as large
    try:
        new = rows_to_insert(spark, loader.table, stored, prune_on="pickup_month")
        # Only the ids found in both are made distinct by a shuffle.
        assert "SortMergeJoin" not in new._jdf.queryExecution().executedPlan().toString()
        assert len(_exchanged(new)) == 1 and new.count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_merge_is_the_same_for_few_and_many_rows_of_a_partition(spark, monkeypatch):
    # Made-up trips of January and, with a pickup a month later, of February.
    trips = _trips(spark)
    later = trips.withColumn("tpep_pickup_datetime", F.expr("tpep_pickup_datetime + INTERVAL 31 DAYS"))
    undated = trips.withColumn("tpep_pickup_datetime", F.lit(None))
    trips = trips.unionByName(later.filter("VendorID = '2'")).unionByName(undated)
    found = []
    for limit in (0, 4, 1_000_000):
        monkeypatch.setattr(ingest, "BROADCAST_KEYS", limit)
        loader = Loader(spark, YELLOW, Workspace(spark, "t-limits"))
        for month in (1, 2, 3, 2):
            loader.load_month(trips, 2019, month)
        found.append(_rows(loader.stored()))
    whole = Loader(spark, YELLOW, Workspace(spark, "t-limits"))
    whole.backfill(trips, (2019, 1), (2019, 3))
    assert found[0] == found[1] == found[2] == _rows(whole.stored())


def test_backfill_compares_ids_without_moving_rows(spark):
    stamped = stamp_lineage(_trips(spark), YELLOW)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")  # every table counts as large
    try:
        kept = earliest_file_rows(stamped, store=Workspace(spark, "t-repeats").path("repeats"))
        assert not _exchanged(kept)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert _rows(kept) == _rows(earliest_file_rows(stamped))


def test_stored_ids_take_about_half_their_text(spark, tmp_path):
    # Made-up trips: one row repeated with other fares, so that every id is new.
    trips = _trips(spark).limit(1).crossJoin(spark.range(5000)).withColumn("fare_amount", F.col("id") / 4).drop("id")
    ws = Workspace(spark, "t-size", str(tmp_path))
    loader = Loader(spark, YELLOW, ws)
    loader.load_month(trips, 2019, 1)
    write_table(loader.stored(), ws, "copy", register=False)
    for table in ("yellow_tripdata", "copy"):
        groups = [pq.ParquetFile(f).metadata.row_group(0) for f in Path(ws.root, table).rglob("*.parquet")]
        ids = [g.column(i) for g in groups for i in range(g.num_columns) if g.column(i).path_in_schema == "unique_row_id"]
        assert sum(g.num_rows for g in groups) == 5000
        assert sum(c.total_compressed_size for c in ids) < 5000 * 22


def test_a_choice_of_many_dates_is_made_at_once(spark, monkeypatch):
    days = [dt.date(2019, 1, 1) + dt.timedelta(days=n) for n in range(1000)]
    rows = spark.createDataFrame([(days[0],), (days[-1],), (dt.date(2018, 1, 1),), (None,)], "day date")
    client, calls = spark.sparkContext._gateway._gateway_client, []
    send = client.send_command
    monkeypatch.setattr(client, "send_command", lambda *a, **b: (calls.append(1), send(*a, **b))[1])
    with_null, dated = ingest._is_any("day", [*days, None]), ingest._is_any("day", days)
    assert 0 < len(calls) < 100  # not some for each date
    assert (rows.filter(with_null).count(), rows.filter(dated).count()) == (3, 2)
