"""Lenient numeric parsing and number-to-text rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_space(text: Column) -> Column:
    """Text without leading and trailing white space (tabs and line breaks included)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_decimal(text: Column) -> Column:
    """Text holding a decimal number (white space trimmed) as a double, else null."""
    trimmed = strip_space(text)
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast("double"))


def whole_number_text(value: Column) -> Column:
    """Render a double id as text: whole numbers without a decimal part or exponent.

    40517.0 gives '40517'. A non-whole value gives its shortest decimal text,
    without an exponent where 38 digits can hold it.
    """
    is_whole = (F.rint(value) == value) & (F.abs(value) < F.lit(1e37))
    shortest = value.cast("string")
    plain = F.regexp_replace(shortest.try_cast("decimal(38,20)").cast("string"), "0+$", "")
    return F.when(value.isNull(), F.lit(None).cast("string")).when(
        is_whole, value.cast("decimal(38,0)").cast("string")
    ).otherwise(F.when(shortest.contains("E"), F.coalesce(plain, shortest)).otherwise(shortest))
