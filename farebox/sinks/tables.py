"""Publishing DataFrames as views and fully rebuilt Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from farebox.workspace import Workspace


def write_table(df: DataFrame, ws: Workspace, name: str, partition_by: list[str] | None = None,
                register: bool = True, measures: dict[str, str] | None = None) -> DataFrame:
    """Rebuilds table ``name`` from ``df`` (overwrite) and returns a read of it.

    Reading the written files back cuts the lineage, so later models reuse
    the stored rows instead of recomputing them.  Zstandard stores the hex digests of
    row ids in about half the bytes of their text.  ``measures`` are SQL aggregates that
    Spark gathers while it writes; ``ws.measured[name]`` holds their values.
    """
    path = ws.path(name)
    if measures:
        seen = Observation(name)
        df = df.observe(seen, *[F.expr(sql).alias(key) for key, sql in measures.items()])
    writer = df.write.mode("overwrite").format("parquet").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    if measures:
        ws.measured[name] = seen.get
    spark = df.sparkSession
    if register:
        table = ws.table(name)
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=path, source="parquet")
        if partition_by:
            spark.catalog.recoverPartitions(table)
        return spark.table(table)
    return spark.read.parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publishes ``df`` as a temporary view and returns the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize(df: DataFrame, ws: Workspace, name: str, kind: str, measures: dict[str, str] | None = None) -> DataFrame:
    """A model as a 'view' (recomputed on use) or a 'table' (stored, with ``measures`` taken on the way)."""
    if kind == "view":
        return publish_view(df, ws.table(name))
    if kind == "table":
        return write_table(df, ws, name, measures=measures)
    raise ValueError(f"unknown materialisation {kind!r}")
