"""Casts that tolerate the dirt found in trip files and messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# A whole number written as text: optional sign, then digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
NUMBER_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_int(c, type_: str = "int") -> Column:
    """Integer cast that gives NULL instead of failing on text like '' or '1.5'."""
    return _col(c).try_cast(type_)


def strict_int_text(c, type_: str = "int") -> Column:
    """Integer from text holding only an optional sign and digits; NULL otherwise.

    Unlike a plain cast this rejects '74.0', ' 74' and '7e1', which is how
    message payloads must be read.
    """
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(type_))


def to_double(c) -> Column:
    """Double from a number or from text that is a decimal number; NULL otherwise."""
    c = _col(c)
    return F.when(c.cast("string").rlike(NUMBER_TEXT), c.try_cast("double"))


def money(c) -> Column:
    """Amount as a two-place decimal, rounding half away from zero."""
    return _col(c).try_cast(MONEY)


def text_of_number(c) -> Column:
    """A double as decimal text in its shortest form, with at least one fractional
    digit and never an exponent (up to 20 whole and 18 fractional digits)."""
    c = _col(c)
    digits = F.regexp_replace(c.try_cast("decimal(38,18)").cast("string"), "0+$", "")
    plain = F.when(digits.endswith("."), F.concat(digits, F.lit("0"))).otherwise(digits)
    text = c.cast("string")
    return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)
