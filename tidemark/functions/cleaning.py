"""Cleaning of wire values into lake types, money arithmetic and name keys.

All functions map columns to columns with built-in expressions, so they run
inside whole-stage code generation on batch and streaming plans alike.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, and
# an optional exponent.  Words such as NaN or Infinity are not numbers here.
_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def clean_price(text: Column, type_: str = "double") -> Column:
    """Price text to a number: every comma removed, outer white space ignored.

    ``"1,234.50"`` gives 1234.5, ``"12,5"`` gives 125 and ``"N/A"`` gives null.
    """
    stripped = F.regexp_replace(F.regexp_replace(text, ",", ""), r"^\s+|\s+$", "")
    return F.when(stripped.rlike(_NUMBER), stripped.try_cast(type_))


def micros_to_timestamp(micros: Column) -> Column:
    """Epoch microseconds to the exact instant (0 is 1970-01-01, null stays null)."""
    return F.timestamp_micros(micros)


def millis_to_timestamp(millis: Column) -> Column:
    """Epoch milliseconds to an instant."""
    return F.timestamp_millis(millis)


def instant(text: str) -> Column:
    """An instant given as UTC text, such as ``2026-03-25 00:00:00``."""
    return F.to_timestamp(F.lit(text + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")


def cents(price: Column) -> Column:
    """A price rounded half-up to cents as ``decimal(10,2)``; null when it does not fit."""
    return price.try_cast("decimal(10,2)")


def order_value(price: Column, quantity: Column) -> Column:
    """Exact value of one order line: cents times quantity, null if either is null."""
    return cents(price) * quantity.cast("decimal(10,0)")


def total_value(price: Column, quantity: Column) -> Column:
    """Aggregate of ``order_value`` as ``decimal(38,2)``; null when no row adds."""
    return F.sum(order_value(price, quantity)).cast("decimal(38,2)")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def hour_of(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def _make_normalizer():
    # Built in a closure so the function travels to Python workers by value and
    # needs nothing from this package there.
    def normalize(names: pd.Series) -> pd.Series:
        def one(text):
            if text is None:
                return None
            return " ".join(unicodedata.normalize("NFC", text).split()).lower()

        return names.map(one)

    return F.pandas_udf(normalize, "string")


_normalize_udf = None


def normalize_name(name: Column) -> Column:
    """Key that merges spellings of one name: Unicode NFC, trimmed, inner white
    space collapsed to one space, lower case.

    Spark has no built-in Unicode normalization, so this is an Arrow-batched
    pandas function; callers apply it to distinct names after a partial
    aggregation, so its cost follows the number of spellings, not of rows.
    """
    global _normalize_udf
    if _normalize_udf is None:
        _normalize_udf = _make_normalizer()
    return _normalize_udf(name)
