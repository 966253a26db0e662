"""From monthly files to the revenue mart in one job.

Every green and yellow monthly file is merged insert-only into its
cumulative service table (a backfill: one merge with the result of loading
the files one by one in calendar order), staging reads the loaded tables,
the trip fact is written once and the monthly zone revenue mart is rebuilt
from it.  Rerunning the loads over the same files adds no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.plans.ingest import Loader, file_months
from farebox.plans.models import ModelBuild
from farebox.schemas import GREEN, YELLOW
from farebox.sources.tables import Inputs
from farebox.workspace import Workspace


def load_services(spark: SparkSession, root: str, ws: Workspace) -> dict[str, Loader]:
    """Loads every monthly file of green and yellow into their tables."""
    inputs = Inputs(spark, root)
    loaders = {}
    for svc in (GREEN, YELLOW):
        trips = inputs.trips(svc.name)
        months = file_months(trips)
        loader = Loader(spark, svc, ws)
        if months:
            loader.backfill(trips, months[0], months[-1])
        loaders[svc.name] = loader
    return loaders


def revenue_from_monthly_files(spark: SparkSession, root: str,
                               ws: Workspace | None = None) -> DataFrame:
    """Loads the files, builds staging and the fact, and publishes the mart."""
    ws = ws or Workspace(spark, "revenue")
    loaders = load_services(spark, root, ws)
    build = ModelBuild(spark, root, ws, raw_green=loaders["green"].stored(),
                       raw_yellow=loaders["yellow"].stored())
    return build.monthly_zone_revenue()


def run_revenue_from_monthly_files(spark: SparkSession, root: str) -> DataFrame:
    """The flagship job: monthly files to loaded tables, staging, fact and the revenue mart."""
    return revenue_from_monthly_files(spark, root)
