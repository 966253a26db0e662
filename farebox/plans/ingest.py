"""Loading monthly trip files into cumulative tables.

A load stamps every row of one monthly file with a row hash and the file
name, replaces a staging table with those rows, and merges them into the
target insert-only: a row is added when no stored row has its hash, so a
rerun adds nothing while repeats inside one file are all kept.  Without a
transactional table format the merge is an anti-join and an append, which
assumes a single writer per target.

A backfill loads a range of months in one plan: for each hash it keeps the
rows of the earliest file holding it, which is exactly what loading the
files one by one in calendar order stores.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import row_hash_full, row_hash_route
from farebox.schemas import GREEN, LINEAGE_COMMENTS, YELLOW, Service
from farebox.sources.files import external_table
from farebox.sources.tables import Inputs
from farebox.workspace import Workspace

HASHES = {"full": row_hash_full, "route": row_hash_route}

# The month in a monthly file name such as 'yellow_tripdata_2019-01.csv'.
MONTH_IN_NAME = re.compile(r"_(\d{4})-(\d{2})\.")

# Up to this many row hashes are broadcast, about 100 MB in each executor; more are joined by a shuffle.
BROADCAST_KEYS = 1_000_000


# ---------------------------------------------------------------- months and files

def month_range(first: tuple[int, int], last: tuple[int, int]) -> list[tuple[int, int]]:
    """Calendar months from ``first`` to ``last`` inclusive, as (year, month)."""
    (y, m), out = first, []
    while (y, m) <= tuple(last):
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def file_months(trips: DataFrame) -> list[tuple[int, int]]:
    """The (year, month) of every monthly file present, in calendar order.

    Only the distinct file names reach the driver: one per month."""
    names = [r[0] for r in trips.select("source_file").distinct().collect()]
    found = {name: MONTH_IN_NAME.search(name or "") for name in names}
    if odd := [name for name, month in found.items() if not month]:
        raise ValueError(f"no month in the file names {odd[:5]}")
    return sorted({(int(m.group(1)), int(m.group(2))) for m in found.values()})


def month_file(trips: DataFrame, service: Service, year: int, month: int) -> DataFrame:
    """The rows of one monthly file, in the file's column order."""
    name = service.file_name(year, month)
    return trips.filter(F.col("source_file") == name).select(*service.column_names, "source_file")


# ---------------------------------------------------------------- stamping and merging

def stamp_lineage(rows: DataFrame, service: Service, hash_kind: str = "full", *more) -> DataFrame:
    """Puts ``unique_row_id`` and ``filename`` in front of the trip columns, and
    ``more`` columns after them."""
    h = HASHES[hash_kind](rows, "VendorID", service.pickup, service.dropoff)
    return rows.select(h.alias("unique_row_id"), F.col("source_file").alias("filename"),
                       *service.column_names, *more)


def target_columns(service: Service, hash_kind: str = "full", numeric: bool = False):
    """(name, type, comment) of a loaded table's columns."""
    id_type = T.BinaryType() if hash_kind == "route" else T.StringType()
    cols = [("unique_row_id", id_type, LINEAGE_COMMENTS["unique_row_id"]),
            ("filename", T.StringType(), LINEAGE_COMMENTS["filename"])]
    for name, dtype, comment in service.columns:
        if numeric and isinstance(dtype, T.DoubleType):
            dtype = T.DecimalType(18, 2)
        elif numeric and isinstance(dtype, T.IntegerType):
            dtype = T.LongType()
        cols.append((name, dtype, comment))
    return cols


def ensure_table(spark: SparkSession, table: str, path: str, columns,
                 partition_by: list[tuple[str, T.DataType, str]] | None = None,
                 bucket_by: tuple[str, int] | None = None) -> None:
    """Creates a typed Parquet table with column descriptions if it is absent.

    ``bucket_by`` is a column and a number of buckets that its rows are hashed to.
    Zstandard stores a hex digest in about half the bytes of its text."""
    def ddl(cols):
        return ", ".join(f"`{n}` {t.simpleString()} COMMENT '{c.replace(chr(39), '')}'"
                         for n, t, c in cols)
    all_cols = list(columns) + list(partition_by or [])
    part = f" PARTITIONED BY ({', '.join(n for n, _, _ in partition_by)})" if partition_by else ""
    if bucket_by:
        part += f" CLUSTERED BY ({bucket_by[0]}) INTO {bucket_by[1]} BUCKETS"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl(all_cols)}) USING parquet "
              f"OPTIONS (compression 'zstd'){part} LOCATION '{path}'")


def reload_staging(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Empties the staging table and fills it with ``rows``; returns its rows."""
    rows.write.insertInto(table, overwrite=True)
    return spark.table(table)


def _is_empty(spark: SparkSession, table: str, partitioned: bool) -> bool:
    """Whether a table holds no rows; for a partitioned table the catalog's
    partition list answers without listing any files."""
    if partitioned:
        return spark.sql(f"SHOW PARTITIONS {table}").isEmpty()
    return spark.table(table).isEmpty()


def rows_to_insert(spark: SparkSession, table: str, batch: DataFrame, key: str = "unique_row_id",
                   prune_on: str | None = None, touched: DataFrame | None = None,
                   buckets: int | None = None) -> DataFrame:
    """The batch rows that ``merge_insert_new`` appends."""
    target = spark.table(table)
    if buckets:
        # Dealt like the stored rows, so that only the batch moves for the join
        # and each task then writes one bucket.
        batch = batch.repartition(buckets, key)
    if _is_empty(spark, table, partitioned=prune_on is not None):
        # Nothing stored yet: every batch row is new.
        return batch.select(*target.columns)
    if prune_on is None:
        return batch.join(target.select(key), key, "left_anti").select(*target.columns)
    source = touched if touched is not None else batch
    rows = {value: n for value, n in source.groupBy(prune_on).count().collect()}
    new, few = batch, []
    if touched is None and not buckets and _may_broadcast(spark):
        few = _values_with_few_rows(rows)
    if many := [value for value in rows if value not in few]:
        # The key alone decides: a NULL partition value equals no other.
        new = new.join(target.filter(_is_any(prune_on, many)).select(key), key, "left_anti")
    if few:
        # A month's file has a few trips in nearly every partition.  Their keys go to the
        # stored rows, so that the history does not move with each load.
        keys = batch.filter(_is_any(prune_on, few)).select(key)
        known = target.filter(_is_any(prune_on, few)).select(key).join(F.broadcast(keys), key, "left_semi")
        new = new.join(F.broadcast(known.distinct()), key, "left_anti")
    return new.select(*target.columns)


def _may_broadcast(spark: SparkSession) -> bool:
    """Whether the session lets Spark broadcast tables at all."""
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def _values_with_few_rows(rows: dict) -> list:
    """The values with the fewest rows, as long as they have ``BROADCAST_KEYS`` rows or fewer in all."""
    few, total = [], 0
    for value, n in sorted(rows.items(), key=lambda item: item[1]):
        total += n
        if total > BROADCAST_KEYS:
            break
        few.append(value)
    return few


def _is_any(column: str, values: list) -> F.Column:
    """Whether ``column`` has one of the values, of which one may be NULL."""
    present = [v for v in values if v is not None]
    if present and all(type(v) is dt.date for v in present):
        # A column object for each of a thousand dates takes seconds to make, one text does not.
        found = F.expr(f"`{column}` IN ({', '.join(f"DATE'{v}'" for v in present)})")
    else:
        found = F.col(column).isin(present) if present else F.lit(False)
    return found | F.col(column).isNull() if len(present) < len(values) else found


def merge_insert_new(spark: SparkSession, table: str, batch: DataFrame, key: str = "unique_row_id",
                     prune_on: str | None = None, touched: DataFrame | None = None,
                     buckets: int | None = None) -> None:
    """Appends the batch rows whose ``key`` no stored row has; repeats inside
    the batch are all appended.

    ``prune_on`` names a partition column that equal keys share: the target
    is read only in the partitions the batch touches (one value for each, taken
    from the batch rows, or from ``touched``, a cheaper superset of them), so a
    monthly load reads a few partitions of the history, not all of it.

    ``buckets`` is the target's number of buckets by ``key``, if it has any: the
    stored rows are then joined where they lie, without a shuffle.
    """
    new = rows_to_insert(spark, table, batch, key, prune_on, touched, buckets)
    if prune_on is not None and not buckets:
        # One writer per touched partition, split again by adaptive execution
        # where a partition is large, so each load adds few, well-sized files.
        if key == "unique_row_id" and dict(new.dtypes)[key] == "string":
            # A hex digest moves as its bytes, half as long.
            new = (new.withColumn(key, F.unhex(key)).hint("rebalance", prune_on)
                      .withColumn(key, F.lower(F.hex(key))))
        else:
            new = new.hint("rebalance", prune_on)
    new.write.insertInto(table)


# ---------------------------------------------------------------- the monthly load

class Loader:
    """Cumulative loaded tables of one service in one workspace.

    The target is partitioned by the pickup's month (by its date for the
    warehouse-style route hash).  Both hashes include the pickup time, so
    equal ids share a partition and a merge reads only the partitions its
    batch touches, not the whole history.

    With ``buckets``, each partition is also bucketed by the row hash, and a load
    shuffles its own rows only.  Every load adds that many files to a partition it
    touches, so this pays off once a month's rows are too many to move each time.
    """

    def __init__(self, spark: SparkSession, service: Service, ws: Workspace | None = None,
                 hash_kind: str = "full", buckets: int | None = None):
        self.spark = spark
        self.service = service
        self.hash_kind = hash_kind
        self.buckets = buckets
        self.ws = ws or Workspace(spark, f"load-{service.name}")
        self.table = self.ws.table(f"{service.name}_tripdata")
        self.numeric = hash_kind == "route"
        if hash_kind == "route":
            self.partition = ("pickup_date", T.DateType(), "Calendar date of the pickup")
        else:
            self.partition = ("pickup_month", T.DateType(), "First day of the pickup's month")
        ensure_table(spark, self.table, self.ws.path(f"{service.name}_tripdata"),
                     target_columns(service, hash_kind, numeric=self.numeric), [self.partition],
                     ("unique_row_id", buckets) if buckets else None)
        self.staging = self.ws.table(f"{service.name}_staging")

    def _partition_value(self) -> F.Column:
        day = F.to_date(self.service.pickup)
        return day if self.partition[0] == "pickup_date" else F.trunc(day, "month")

    def _typed(self, stamped: DataFrame) -> DataFrame:
        cols = target_columns(self.service, self.hash_kind, numeric=self.numeric)
        out = stamped.select(*[F.col(n).cast(t) for n, t, _ in cols])
        return out.withColumn(self.partition[0], self._partition_value())

    def load_month(self, trips: DataFrame, year: int, month: int) -> None:
        """Loads one monthly file into the target."""
        ensure_table(self.spark, self.staging, self.ws.path(f"{self.service.name}_staging"),
                     target_columns(self.service, self.hash_kind))
        staged = reload_staging(self.spark, self.staging, stamp_lineage(
            month_file(trips, self.service, year, month), self.service, self.hash_kind))
        merge_insert_new(self.spark, self.table, self._typed(staged), prune_on=self.partition[0], buckets=self.buckets)

    def backfill(self, trips: DataFrame, first: tuple[int, int], last: tuple[int, int]) -> None:
        """Loads every monthly file from ``first`` to ``last`` in one merge, with
        the result of loading them one by one in calendar order."""
        names = [self.service.file_name(y, m) for y, m in month_range(first, last)]
        self.load_files(trips.filter(F.col("source_file").isin(names)), file_order("source_file"))

    def load_files(self, rows: DataFrame, order: F.Column) -> None:
        """Merges the rows of many files (named in ``source_file``) at once, with the
        result of loading the files one by one by ``order``, a number for each file."""
        rows = rows.select(*self.service.column_names, "source_file", order.alias("_order"))
        stamped = stamp_lineage(rows, self.service, self.hash_kind, "_order")
        touched = rows.select(self._partition_value().alias(self.partition[0]))
        first = earliest_file_rows(stamped, order=F.col("_order"), store=self.ws.path(f"{self.service.name}_repeats"))
        merge_insert_new(self.spark, self.table, self._typed(first), prune_on=self.partition[0], touched=touched,
                         buckets=self.buckets)

    def stored(self) -> DataFrame:
        """The loaded table, without the partition column."""
        return self.spark.table(self.table).drop(self.partition[0])


def file_order(file_column: str = "filename") -> F.Column:
    """The month of a '..._YYYY-MM.csv' file name as the integer YYYYMM, which
    sorts like the calendar.  A name without a month stops the job."""
    name = F.coalesce(F.col(file_column), F.lit("NULL"))
    month = F.regexp_extract(name, r"_(\d{4}-\d{2})\.", 1)
    return (F.when(month == "", F.raise_error(F.concat(F.lit("no month in the file name "), name)).cast("int"))
             .otherwise(F.replace(month, F.lit("-"), F.lit("")).cast("int")))


def earliest_file_rows(stamped: DataFrame, file_column: str = "filename", order: F.Column | None = None,
                       store: str | None = None) -> DataFrame:
    """Every row of the earliest file that holds each ``unique_row_id``: by the
    month in its name, or by ``order``, a number for each file.

    Few ids are in several files.  With ``store``, a folder to keep those ids in, they are
    worked out first and sent to the rows, so that whole rows do not move to be compared."""
    key = "unique_row_id"
    digest = F.unhex(key) if dict(stamped.dtypes)[key] == "string" else F.col(key)
    ordered = stamped.withColumn("_order", file_order(file_column) if order is None else order)
    repeated = (ordered.groupBy(digest.alias("_id"))
                       .agg(F.min("_order").alias("_first"), F.max("_order").alias("_last"))
                       .filter(F.col("_last") > F.col("_first")).drop("_last"))
    if store:
        repeated.write.mode("overwrite").parquet(store)
        repeated = stamped.sparkSession.read.parquet(store)
        if repeated.count() <= BROADCAST_KEYS:
            repeated = F.broadcast(repeated)
    return (ordered.join(repeated, (digest == F.col("_id")) & (F.col("_order") > F.col("_first")), "left_anti")
                   .drop("_order"))


def rows_by_file_pattern(loaded: DataFrame, pattern: str = "2020") -> DataFrame:
    """Stored rows whose file name contains ``pattern`` (case-sensitive)."""
    return loaded.filter(F.col("filename").contains(pattern)).agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- jobs over an input folder

def _load_all_months(spark, root, service, hash_kind="full", in_place=False) -> Loader:
    inputs = Inputs(spark, root)
    loader = Loader(spark, service, hash_kind=hash_kind)
    if in_place:
        # The source files are registered as a table where they lie; the
        # monthly file is a filter on that table, nothing is copied.
        trips = external_table(spark, loader.ws.table(f"{service.name}_external"),
                               inputs.path(f"{service.name}_trips"))
    else:
        trips = inputs.trips(service.name)
    for y, m in file_months(trips):
        loader.load_month(trips, y, m)
    return loader


def run_load_month_yellow(spark: SparkSession, root: str) -> DataFrame:
    """Loads every yellow monthly file, one month at a time in calendar order."""
    return _load_all_months(spark, root, YELLOW).stored()


def run_load_month_green(spark: SparkSession, root: str) -> DataFrame:
    """Loads every green monthly file, one month at a time in calendar order."""
    return _load_all_months(spark, root, GREEN).stored()


def run_load_month_route_hash(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse-style loads of every yellow monthly file, keyed by the route hash."""
    return _load_all_months(spark, root, YELLOW, hash_kind="route", in_place=True).stored()


def run_backfill_months(spark: SparkSession, root: str, first=(2019, 1), last=(2021, 12)) -> DataFrame:
    """One-run backfill of the yellow months ``first`` to ``last``."""
    loader = Loader(spark, YELLOW)
    loader.backfill(Inputs(spark, root).yellow_trips, first, last)
    return loader.stored()


def run_load_month_single(spark: SparkSession, root: str, year: int = 2019, month: int = 1) -> DataFrame:
    """Adds one missed yellow month to a table that holds every other month."""
    trips = Inputs(spark, root).yellow_trips
    loader = Loader(spark, YELLOW)
    others = trips.filter(F.col("source_file") != YELLOW.file_name(year, month))
    months = file_months(others)
    if months:
        loader.backfill(others, months[0], months[-1])
    loader.load_month(trips, year, month)
    return loader.stored()


def run_rows_by_file_pattern(spark: SparkSession, root: str, service: str = "yellow",
                             pattern: str = "2020") -> DataFrame:
    """Rows of the loaded table (every month, in calendar order) from files
    whose name contains ``pattern``."""
    svc = YELLOW if service == "yellow" else GREEN
    trips = Inputs(spark, root).trips(svc.name)
    stamped = stamp_lineage(trips.select(*svc.column_names, "source_file"), svc)
    loaded = earliest_file_rows(stamped)
    return rows_by_file_pattern(loaded, pattern).select(
        F.lit(service).alias("service"), F.lit(pattern).alias("pattern"), "rows")


def reconcile_loaded_counts(trips: DataFrame, service: Service) -> DataFrame:
    """Per monthly file: rows in the file, rows a calendar-order load stores
    from it, and rows it skips because an earlier file already stored their
    hash."""
    stamped = stamp_lineage(trips.select(*service.column_names, "source_file"), service)
    source = stamped.groupBy("filename").agg(F.count(F.lit(1)).alias("source_rows"))
    stored = earliest_file_rows(stamped).groupBy("filename").agg(F.count(F.lit(1)).alias("stored_rows"))
    return (source.join(stored, "filename", "left")
                  .select(F.lit(service.name).alias("service"), F.col("filename").alias("file_name"),
                          "source_rows", F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"))
                  .withColumn("skipped_rows", F.col("source_rows") - F.col("stored_rows")))


def run_reconcile_loaded_counts(spark: SparkSession, root: str) -> DataFrame:
    """Load reconciliation of every yellow and green monthly file."""
    inputs = Inputs(spark, root)
    return (reconcile_loaded_counts(inputs.yellow_trips, YELLOW)
            .unionByName(reconcile_loaded_counts(inputs.green_trips, GREEN)))
