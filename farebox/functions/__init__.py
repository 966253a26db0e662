"""Column expressions: casts, hashes, codes, calendar and JSON helpers.

Each function returns a native Spark ``Column``, so it stays inside
whole-stage code generation; none is a Python UDF.
"""

from farebox.functions.casts import (
    money, safe_int, strict_int_text, text_of_number, to_double,
)
from farebox.functions.codes import payment_description, replace_text
from farebox.functions.hashing import (
    row_hash_full, row_hash_route, surrogate_key,
)
from farebox.functions.timeparts import (
    calendar_parts, duration_hours, duration_seconds, from_epoch_millis,
    local_date, month_start, parse_timestamp, parse_utc_timestamp, ts_text,
)
from farebox.functions.metrics import growth_ratio

__all__ = [
    "money", "safe_int", "strict_int_text", "text_of_number", "to_double",
    "payment_description", "replace_text", "row_hash_full", "row_hash_route",
    "surrogate_key", "calendar_parts", "duration_hours", "duration_seconds",
    "from_epoch_millis", "local_date", "month_start", "parse_timestamp",
    "parse_utc_timestamp", "ts_text", "growth_ratio",
]
