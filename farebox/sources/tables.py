"""The raw input tables of the platform, read from one folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("taxi_zones", "yellow_trips", "green_trips", "fhv_trips", "trip_messages",
          "test_messages", "product_docs", "landing_lines")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table, ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Inputs:
    """Lazy handles on the input tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def trips(self, service: str) -> DataFrame:
        return read_table(self.spark, self.root, f"{service}_trips")


def sql_over_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Registers ``df`` as view ``name`` and runs ``sql`` over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)
