"""Price list values: raw price text to numbers, and product names with missing values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.payload import MISSING_VALUE_TOKENS

# Optional sign, digits, optional fraction, optional exponent (surrounding spaces allowed).
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def price_is_missing(text: Column) -> Column:
    """Null, or one of the usual missing-value tokens."""
    return text.isNull() | F.trim(text).isin(MISSING_VALUE_TOKENS)


def price_is_number(text: Column) -> Column:
    return F.coalesce(F.trim(text).rlike(DECIMAL_TEXT), F.lit(False))


def parse_price(text: Column) -> Column:
    """Price text -> double; null for missing values and for text that is not a number."""
    return F.when(~price_is_missing(text) & price_is_number(text), F.trim(text).cast("double"))


def price_is_bad(text: Column) -> Column:
    """True for text that is neither a number nor a missing value (e.g. ``12,50``, ``free``)."""
    return ~price_is_missing(text) & ~price_is_number(text)


def clean_product_name(name: Column) -> Column:
    """The name exactly as given; null when empty or a missing-value token."""
    return F.when(~name.isin(MISSING_VALUE_TOKENS), name)


def default_name(name: Column) -> Column:
    return F.coalesce(name, F.lit(""))


def default_price(price: Column) -> Column:
    return F.coalesce(price.cast("double"), F.lit(0.0))
