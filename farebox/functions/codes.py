"""Decoding of coded values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment type codes of the trip records and their descriptions.
PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
PAYMENT_OTHER = "EMPTY"


def payment_description(c) -> Column:
    """Description of a payment code; 'EMPTY' for any other code, NULL included."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for code, text in PAYMENT_TYPES.items():
        expr = (F.when(c == code, text) if expr is None else expr.when(c == code, text))
    return expr.otherwise(PAYMENT_OTHER)


def replace_text(c, old: str, new: str) -> Column:
    """Every exact, case-sensitive occurrence of ``old`` replaced by ``new``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.replace(c, F.lit(old), F.lit(new))
