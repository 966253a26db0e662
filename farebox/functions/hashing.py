"""Row identities: the load-time row hashes and the model's trip id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.functions.casts import text_of_number
from farebox.functions.timeparts import ts_text


def _text(c: Column, dtype: str) -> Column:
    if dtype in ("timestamp", "timestamp_ntz"):
        return ts_text(c)
    if dtype == "double":
        return text_of_number(c)
    return c.cast("string")


def _hash_input(df_types: dict, columns: list[str]) -> Column:
    parts = [F.coalesce(_text(F.col(c), df_types[c]), F.lit("")) for c in columns]
    return F.concat(*parts)


def row_hash_full(df, vendor: str, pickup: str, dropoff: str) -> Column:
    """Hex MD5 of vendor, times, both locations, fare and distance, unseparated.

    NULL parts count as ''; times are rendered 'yyyy-MM-dd HH:mm:ss' and
    numbers in Spark's shortest form with one fractional digit at least.
    """
    types = dict(df.dtypes)
    cols = [vendor, pickup, dropoff, "PULocationID", "DOLocationID", "fare_amount",
            "trip_distance"]
    return F.md5(_hash_input(types, cols))


def row_hash_route(df, vendor: str, pickup: str, dropoff: str) -> Column:
    """16-byte MD5 of vendor, times and both locations: a repeated trip with a
    corrected fare keeps its id."""
    types = dict(df.dtypes)
    cols = [vendor, pickup, dropoff, "PULocationID", "DOLocationID"]
    return F.unhex(F.md5(_hash_input(types, cols)))


def surrogate_key(*columns) -> Column:
    """Hex MD5 of the columns' text joined with '-'; a NULL part is spelled out."""
    parts = []
    for c in columns:
        c = F.col(c) if isinstance(c, str) else c
        parts.append(F.coalesce(c.cast("string"), F.lit("<null>")))
    return F.md5(F.concat_ws("-", *parts))
