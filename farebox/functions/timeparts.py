"""Time and calendar expressions.

Trip times are wall-clock ``timestamp_ntz`` values; message times are
instants.  Functions here never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Epoch milliseconds of the first and last instant that a timestamp can name.
FIRST_MILLIS, LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_text(c) -> Column:
    """A wall-clock time as 'yyyy-MM-dd HH:mm:ss', whatever the session time
    zone: the text of a ``timestamp_ntz`` without its fraction of a second."""
    return F.substring(_col(c).cast("timestamp_ntz").cast("string"), 1, 19)


def parse_timestamp(c) -> Column:
    """Wall-clock time from 'yyyy-MM-dd HH:mm:ss' text; NULL when it does not parse."""
    c = _col(c)
    return F.when(c.rlike(TIME_PATTERN), c.try_cast("timestamp_ntz"))


def parse_utc_timestamp(c) -> Column:
    """Instant from wall-clock text read as UTC; NULL when it does not parse."""
    c = _col(c)
    return F.when(c.rlike(TIME_PATTERN), F.concat(c, F.lit("Z")).try_cast("timestamp"))


def from_epoch_millis(c) -> Column:
    """Instant that many milliseconds after the epoch, fractions truncated toward
    zero; NULL outside the years 1 to 9999."""
    millis = _col(c).try_cast("decimal(38,18)").try_cast("bigint")
    return F.when(millis.between(FIRST_MILLIS, LAST_MILLIS), F.timestamp_millis(millis))


def calendar_parts(c) -> dict[str, Column]:
    c = _col(c)
    return {"date": F.to_date(c), "year": F.year(c), "quarter": F.quarter(c),
            "month": F.month(c)}


def month_start(c) -> Column:
    """Midnight of the first day of the month, as a wall-clock time."""
    return F.trunc(F.to_date(_col(c)), "month").cast("timestamp_ntz")


def duration_seconds(start, end) -> Column:
    """Whole seconds from start to end; negative when end is earlier."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def duration_hours(start, end) -> Column:
    """Difference of epoch seconds, in hours, as a double."""
    return duration_seconds(start, end).cast("double") / F.lit(3600.0)


def local_date(c, zone: str | None) -> Column:
    """Date of a wall-clock time read as UTC and shown in ``zone``; the
    wall-clock date itself when no zone is given."""
    c = _col(c)
    if not zone:
        return F.to_date(c)
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), c.cast("timestamp_ntz")))
