"""The warehouse models: staging, dimensions, the trip fact and the marts.

::

    green, yellow staging + zones -> fact_trips -> monthly_zone_revenue,
                                                  quarterly_revenue_growth,
                                                  monthly_fare_percentiles
    fhv staging + zones -----------> dim_fhv_trips -> fhv_zone_traveltime_p90

Staging models are views (recomputed where used); the others are stored
tables, so the fact is computed once and each mart reads the stored rows.
Zones are broadcast after a size check; deduplication and aggregation are
the only shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import (
    calendar_parts, duration_seconds, growth_ratio, money, month_start,
    payment_description, replace_text, safe_int, surrogate_key, ts_text,
)
from farebox.operators.dedup import dedup_first
from farebox.operators.percentiles import exact_percentiles
from farebox.operators.ranking import lag_previous, nth_by_rank
from farebox.operators.zones import join_zone_pair, known_zones
from farebox.schemas import GREEN, YELLOW, Service
from farebox.sinks.tables import materialize
from farebox.sources.tables import Inputs
from farebox.workspace import Workspace

MONEY_COLUMNS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
                 "improvement_surcharge", "total_amount"]

STAGING_COLUMNS = ["tripid", "vendorid", "ratecodeid", "pickup_locationid", "dropoff_locationid",
                   "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
                   "trip_distance", "trip_type", *MONEY_COLUMNS, "payment_type",
                   "payment_type_description"]

FACT_COLUMNS = ["tripid", "vendorid", "service_type", "ratecodeid", "pickup_locationid",
                "pickup_borough", "pickup_zone", "dropoff_locationid", "dropoff_borough",
                "dropoff_zone", *STAGING_COLUMNS[5:]]


# ---------------------------------------------------------------- staging

def stage_trips(raw: DataFrame, service: Service, test_run: bool = False,
                limit: int = 100) -> DataFrame:
    """Cleans green or yellow trips.

    Drops rows without a vendor, keeps one whole row per vendor and pickup
    time, adds ``tripid``, casts ids to integers (NULL when not an integer)
    and amounts to decimal(18,2), sets a missing payment type to 0 and
    decodes it.  Yellow trips get trip_type 1 and ehail_fee 0.

    ``test_run`` caps the result at ``limit`` rows, ordered by tripid, for
    fast development runs of the model chain.
    """
    raw = raw.select(*service.column_names).filter(F.col("VendorID").isNotNull())
    kept = dedup_first(raw, ["VendorID", service.pickup])
    yellow = service.name == YELLOW.name
    cols = {
        "tripid": surrogate_key(F.col("VendorID"), ts_text(service.pickup)),
        "vendorid": safe_int("VendorID"),
        "ratecodeid": safe_int("RatecodeID"),
        "pickup_locationid": safe_int("PULocationID"),
        "dropoff_locationid": safe_int("DOLocationID"),
        "pickup_datetime": F.col(service.pickup),
        "dropoff_datetime": F.col(service.dropoff),
        "store_and_fwd_flag": F.col("store_and_fwd_flag"),
        "passenger_count": safe_int("passenger_count"),
        "trip_distance": money("trip_distance"),
        "trip_type": F.lit(1) if yellow else safe_int("trip_type"),
    }
    for c in MONEY_COLUMNS:
        cols[c] = F.lit(0).cast("decimal(18,2)") if (yellow and c == "ehail_fee") else money(c)
    cols["payment_type"] = F.coalesce(safe_int("payment_type"), F.lit(0))
    cols["payment_type_description"] = payment_description(cols["payment_type"])
    out = kept.select(*[v.alias(k) for k, v in cols.items()])
    if test_run:
        out = out.orderBy("tripid").limit(limit)
    return out


def stage_fhv(raw: DataFrame) -> DataFrame:
    """Cleans for-hire trips: drops rows without a dispatching base and casts the
    location ids.  Repeated rows stay; there is no deduplication."""
    return (raw.filter(F.col("dispatching_base_num").isNotNull())
               .select("dispatching_base_num", "pickup_datetime", "dropoff_datetime",
                       safe_int("pulocationid").alias("pickup_locationid"),
                       safe_int("dolocationid").alias("dropoff_locationid"),
                       "sr_flag", "affiliated_base_number"))


def dim_zones(zones: DataFrame) -> DataFrame:
    """The zone lookup with the service zone 'Boro Zone' relabelled 'Green Zone'."""
    return zones.select("locationid", "borough", "zone",
                        replace_text("service_zone", "Boro Zone", "Green Zone").alias("service_zone"))


# ---------------------------------------------------------------- core

def fact_trips(green: DataFrame, yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Green and yellow staged trips stacked with a service tag, kept when both
    ends are zones of a known borough, with boroughs and zone names."""
    trips = (green.withColumn("service_type", F.lit(GREEN.label))
             .unionByName(yellow.withColumn("service_type", F.lit(YELLOW.label))))
    return join_zone_pair(trips, known_zones(zones)).select(*FACT_COLUMNS)


def dim_fhv_trips(fhv: DataFrame, zones: DataFrame) -> DataFrame:
    """Staged for-hire trips with pickup year and month, kept when both ends are
    zones of a known borough, with boroughs and zone names."""
    parts = calendar_parts("pickup_datetime")
    joined = join_zone_pair(fhv, known_zones(zones))
    return joined.select("dispatching_base_num", "pickup_datetime", "dropoff_datetime",
                         "pickup_locationid", "dropoff_locationid", "sr_flag",
                         "affiliated_base_number", parts["year"].alias("year"),
                         parts["month"].alias("month"), "pickup_borough", "pickup_zone",
                         "dropoff_borough", "dropoff_zone")


# ---------------------------------------------------------------- marts

def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Per pickup zone name, month and service: money sums, trip count and mean
    passengers and distance.  Ids sharing a zone name merge."""
    names = {c: f"revenue_monthly_{'fare' if c == 'fare_amount' else c}" for c in MONEY_COLUMNS}
    sums = [F.sum(c).cast("decimal(18,2)").alias(name) for c, name in names.items()]
    return (fact.groupBy(F.col("pickup_zone").alias("revenue_zone"),
                         month_start("pickup_datetime").alias("revenue_month"), "service_type")
                .agg(*sums, F.count(F.lit(1)).alias("total_monthly_trips"),
                     F.avg(F.col("passenger_count").cast("double")).alias("avg_monthly_passenger_count"),
                     F.avg(F.col("trip_distance").cast("double")).alias("avg_monthly_trip_distance")))


def quarterly_revenue_growth(fact: DataFrame) -> DataFrame:
    """Revenue per year, quarter and service with the same quarter of the latest
    earlier year present and the year-over-year growth."""
    q = (fact.groupBy(F.year("pickup_datetime").alias("year"),
                      F.quarter("pickup_datetime").alias("quarter"), "service_type")
             .agg(F.sum("total_amount").cast("decimal(18,2)").alias("total_revenue")))
    q = lag_previous(q, "total_revenue", ["service_type", "quarter"], "year", "prev_total_revenue")
    return (q.withColumn("yoy_growth", growth_ratio("total_revenue", "prev_total_revenue"))
             .select("year", "quarter", "service_type", "total_revenue", "prev_total_revenue",
                     "yoy_growth")
             .orderBy("service_type", "year", "quarter"))


def monthly_fare_percentiles(fact: DataFrame) -> DataFrame:
    """Exact p97, p95 and p90 of the fare per service, year and month over paid
    cash and card trips with a positive fare and distance."""
    paid = fact.filter((F.col("fare_amount") > 0) & (F.col("trip_distance") > 0)
                       & F.col("payment_type_description").isin("Cash", "Credit card"))
    agg = (paid.groupBy("service_type", F.year("pickup_datetime").alias("year"),
                        F.month("pickup_datetime").alias("month"))
               .agg(exact_percentiles("fare_amount", [0.97, 0.95, 0.90]).alias("_p")))
    return agg.select("service_type", "year", "month", F.col("_p")[0].alias("p97"),
                      F.col("_p")[1].alias("p95"), F.col("_p")[2].alias("p90"))


def fhv_zone_traveltime_p90(fhv_trips: DataFrame) -> DataFrame:
    """Exact p90 of trip seconds per year, month and location-id pair, reported
    as distinct rows of zone names (ids sharing a name may give several)."""
    d = fhv_trips.withColumn("trip_duration", duration_seconds("pickup_datetime", "dropoff_datetime"))
    agg = (d.groupBy("year", "month", "pickup_locationid", "dropoff_locationid", "pickup_borough",
                     "pickup_zone", "dropoff_borough", "dropoff_zone")
            .agg(exact_percentiles("trip_duration", [0.90])[0].alias("trip_duration_p90")))
    return agg.select("year", "month", "pickup_borough", "pickup_zone", "dropoff_borough",
                      "dropoff_zone", "trip_duration_p90").distinct()


def borough_pair_monthly_trips(fact: DataFrame) -> DataFrame:
    """Trips and revenue per pickup and drop-off borough pair, month and
    service: the matrix a revenue dashboard draws."""
    return (fact.groupBy("pickup_borough", "dropoff_borough",
                         month_start("pickup_datetime").alias("month"), "service_type")
                .agg(F.count(F.lit(1)).alias("trips"),
                     F.sum("total_amount").cast("decimal(18,2)").alias("total_amount")))


def fhv_base_monthly_share(fhv: DataFrame) -> DataFrame:
    """Monthly for-hire trips per dispatching base, base codes normalised for
    case and surrounding spaces, with each base's share of the month's trips.

    Trips are counted per (month, base) with map-side combining, so a base
    holding a large share costs one row per task; the monthly totals are
    then a second small aggregate joined back on the month.
    """
    base = F.upper(F.trim(F.col("dispatching_base_num")))
    per_base = (fhv.filter(F.col("dispatching_base_num").isNotNull())
                   .groupBy(month_start("pickup_datetime").alias("month"), base.alias("base"))
                   .agg(F.count(F.lit(1)).alias("trips")))
    totals = per_base.groupBy("month").agg(F.sum("trips").alias("_month_trips"))
    return (per_base.join(totals, "month")
                    .withColumn("share", F.col("trips") / F.col("_month_trips"))
                    .drop("_month_trips"))


def best_worst_quarter(quarterly: DataFrame, year: int = 2020) -> DataFrame:
    """Per service, the quarter of ``year`` with the largest and the smallest
    growth; ties go to the earlier quarter."""
    y = quarterly.filter(F.col("year") == year)
    best = F.max(F.struct(F.col("yoy_growth"), (-F.col("quarter")).alias("neg_q")))
    worst = F.min(F.struct(F.col("yoy_growth"), F.col("quarter")))
    return (y.groupBy("service_type").agg(best.alias("_b"), worst.alias("_w"))
             .select("service_type", (-F.col("_b.neg_q")).cast("int").alias("best_quarter"),
                     F.col("_b.yoy_growth").alias("best_growth"),
                     F.col("_w.quarter").cast("int").alias("worst_quarter"),
                     F.col("_w.yoy_growth").alias("worst_growth")))


def second_slowest_destination(p90: DataFrame, year: int = 2019, month: int = 11,
                               pickup_zones: list[str] | None = None, n: int = 2) -> DataFrame:
    """Per pickup zone, the drop-off zones ranked ``n`` by p90 travel time
    (descending, NULLs last, ties share a rank)."""
    rows = p90.filter((F.col("year") == year) & (F.col("month") == month))
    if pickup_zones:
        rows = rows.filter(F.col("pickup_zone").isin(pickup_zones))
    ranked = nth_by_rank(rows, ["pickup_zone"], [F.col("trip_duration_p90").desc_nulls_last()], n)
    return ranked.select("pickup_zone", "dropoff_zone", "trip_duration_p90")


# ---------------------------------------------------------------- build

#: What data tests need to know of a stored model, counted while it is written.
MEASURES = {"monthly_zone_revenue": {
    "null_revenue_monthly_total_amount": "count_if(revenue_monthly_total_amount IS NULL)"}}


class ModelBuild:
    """Builds the models of one input folder into one workspace, each once.

    ``raw_green`` and ``raw_yellow`` may be given to stage from loaded tables
    instead of the raw monthly rows.
    """

    def __init__(self, spark: SparkSession, root: str, ws: Workspace | None = None,
                 raw_green: DataFrame | None = None, raw_yellow: DataFrame | None = None,
                 test_run: bool = False):
        self.spark = spark
        self.inputs = Inputs(spark, root)
        self.ws = ws or Workspace(spark, "models")
        self.raw_green = raw_green
        self.raw_yellow = raw_yellow
        self.test_run = test_run
        self.built: dict[str, DataFrame] = {}
        self.kinds: dict[str, str] = {}

    def _model(self, name: str, kind: str, make) -> DataFrame:
        if name not in self.built:
            self.built[name] = materialize(make(), self.ws, name, kind, MEASURES.get(name))
            self.kinds[name] = kind
        return self.built[name]

    def dim_zones(self) -> DataFrame:
        """The zone dimension (a table)."""
        return self._model("dim_zones", "table", lambda: dim_zones(self.inputs.taxi_zones))

    def stg_green_trips(self) -> DataFrame:
        """Green staging (a view)."""
        raw = self.raw_green if self.raw_green is not None else self.inputs.green_trips
        return self._model("stg_green_trips", "view",
                           lambda: stage_trips(raw, GREEN, self.test_run))

    def stg_yellow_trips(self) -> DataFrame:
        """Yellow staging (a view)."""
        raw = self.raw_yellow if self.raw_yellow is not None else self.inputs.yellow_trips
        return self._model("stg_yellow_trips", "view",
                           lambda: stage_trips(raw, YELLOW, self.test_run))

    def stg_fhv_trips(self) -> DataFrame:
        """For-hire staging (a view)."""
        return self._model("stg_fhv_trips", "view", lambda: stage_fhv(self.inputs.fhv_trips))

    def fact_trips(self) -> DataFrame:
        """The trip fact (a table)."""
        return self._model("fact_trips", "table", lambda: fact_trips(
            self.stg_green_trips(), self.stg_yellow_trips(), self.dim_zones()))

    def dim_fhv_trips(self) -> DataFrame:
        """For-hire trips with zones (a table)."""
        return self._model("dim_fhv_trips", "table",
                           lambda: dim_fhv_trips(self.stg_fhv_trips(), self.dim_zones()))

    def monthly_zone_revenue(self) -> DataFrame:
        """The revenue mart (a table)."""
        return self._model("monthly_zone_revenue", "table",
                           lambda: monthly_zone_revenue(self.fact_trips()))

    def quarterly_revenue_growth(self) -> DataFrame:
        """Quarterly growth (a table)."""
        stored = self._model("quarterly_revenue_growth", "table",
                             lambda: quarterly_revenue_growth(self.fact_trips()))
        # A table of several files has no order of its own.
        return stored.orderBy("service_type", "year", "quarter")

    def monthly_fare_percentiles(self) -> DataFrame:
        """Fare percentiles (a table)."""
        return self._model("monthly_fare_percentiles", "table",
                           lambda: monthly_fare_percentiles(self.fact_trips()))

    def fhv_zone_traveltime_p90(self) -> DataFrame:
        """Travel-time p90 (a table)."""
        return self._model("fhv_zone_traveltime_p90", "table",
                           lambda: fhv_zone_traveltime_p90(self.dim_fhv_trips()))

    ORDER = ("dim_zones", "stg_green_trips", "stg_yellow_trips", "stg_fhv_trips", "fact_trips",
             "dim_fhv_trips", "monthly_zone_revenue", "quarterly_revenue_growth",
             "monthly_fare_percentiles", "fhv_zone_traveltime_p90")

    def build_all(self) -> dict[str, DataFrame]:
        """Every model, each after its inputs."""
        for name in self.ORDER:
            getattr(self, name)()
        return dict(self.built)


# ---------------------------------------------------------------- jobs over an input folder

def run_stg_green_trips(spark: SparkSession, root: str) -> DataFrame:
    """Green staging, published as a view."""
    return ModelBuild(spark, root).stg_green_trips()


def run_stg_yellow_trips(spark: SparkSession, root: str) -> DataFrame:
    """Yellow staging, published as a view."""
    return ModelBuild(spark, root).stg_yellow_trips()


def run_stg_fhv_trips(spark: SparkSession, root: str) -> DataFrame:
    """For-hire staging, published as a view."""
    return ModelBuild(spark, root).stg_fhv_trips()


def run_dev_limit_staging(spark: SparkSession, root: str) -> DataFrame:
    """Green staging with the development cap of 100 rows switched on."""
    return ModelBuild(spark, root, test_run=True).stg_green_trips()


def run_dim_zones(spark: SparkSession, root: str) -> DataFrame:
    """The zone dimension, written as a table."""
    return ModelBuild(spark, root).dim_zones()


def run_fact_trips(spark: SparkSession, root: str) -> DataFrame:
    """The trip fact of green and yellow trips with zone names, written once."""
    return ModelBuild(spark, root).fact_trips()


def run_dim_fhv_trips(spark: SparkSession, root: str) -> DataFrame:
    """For-hire trips with calendar parts and zone names, written as a table."""
    return ModelBuild(spark, root).dim_fhv_trips()


def run_monthly_zone_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The monthly revenue mart by pickup zone and service."""
    return ModelBuild(spark, root).monthly_zone_revenue()


def run_quarterly_revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly revenue per service with year-over-year growth."""
    return ModelBuild(spark, root).quarterly_revenue_growth()


def run_monthly_fare_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact fare percentiles per service and month."""
    return ModelBuild(spark, root).monthly_fare_percentiles()


def run_fhv_zone_traveltime_p90(spark: SparkSession, root: str) -> DataFrame:
    """Exact p90 for-hire travel time per month and zone pair."""
    return ModelBuild(spark, root).fhv_zone_traveltime_p90()


def run_best_worst_quarter(spark: SparkSession, root: str, year: int = 2020) -> DataFrame:
    """Each service's best and worst growth quarter of one year."""
    return best_worst_quarter(ModelBuild(spark, root).quarterly_revenue_growth(), year)


def run_second_slowest_destination(spark: SparkSession, root: str, year: int = 2019,
                                   month: int = 11) -> DataFrame:
    """Per pickup zone, the drop-off with the second-longest p90 travel time."""
    return second_slowest_destination(ModelBuild(spark, root).fhv_zone_traveltime_p90(), year, month)


def run_borough_pair_monthly_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue per borough pair, month and service from the trip fact."""
    return borough_pair_monthly_trips(ModelBuild(spark, root).fact_trips())


def run_fhv_base_monthly_share(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trips and share of every for-hire dispatching base."""
    return fhv_base_monthly_share(Inputs(spark, root).fhv_trips)


def run_recent_trips(spark: SparkSession, root: str, as_of=None, days_back: int = 30) -> DataFrame:
    """Green staged trips picked up at or after midnight of ``as_of`` minus
    ``days_back`` days (default: the current date)."""
    stg = ModelBuild(spark, root).stg_green_trips()
    day = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    since = F.date_sub(day, days_back).cast("timestamp_ntz")
    return stg.filter(F.col("pickup_datetime") >= since).select("tripid", "pickup_datetime")
