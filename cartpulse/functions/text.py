"""Column expressions for emails, prices and product names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    concat,
    greatest,
    lit,
    log1p,
    lower,
    split,
)

# ASCII digits with an optional sign, at most one decimal point and optional surrounding spaces.
_PLAIN_NUMBER_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"


def normalize_email(email: Column | str = "email") -> Column:
    """Lowercase an email for comparison, preserving whitespace and accents."""
    return lower(email)


def price_label(price: Column) -> Column:
    """Format a price for display, e.g. ``$1250.00``, with no thousands separator."""
    return concat(lit("$"), price.cast("decimal(10,2)").cast("string"))


def log_price(price: Column | str) -> Column:
    """Return ``log1p(price)`` to model price sensitivity. Negative prices are clamped to zero."""
    return log1p(greatest(price, lit(0)))


def is_plain_number(text: Column) -> Column:
    """Check whether text is a plain decimal number. A cast would also accept ``1e3`` and tabs."""
    return text.rlike(_PLAIN_NUMBER_PATTERN)


def tokenize_name(name: Column | str) -> Column:
    """Split a product name into distinct lowercase tokens, preserving accents and punctuation."""
    return array_distinct(array_remove(split(lower(name), " "), ""))
