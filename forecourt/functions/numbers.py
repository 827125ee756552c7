"""Strict numeric parsing and arithmetic helpers for reports. None of them raise on bad input."""

import json
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts are both too strict (12.0 is not an integer) and too lenient (1d is a double), so
# the accepted formats are defined here. Each pattern's capture group is the text to cast.
_INTEGER_PATTERN = r"([+-]?[0-9]++)(?:\.0++)?"
_FRACTION_PATTERN = r"([+-]?[0-9]++\.0*+[1-9][0-9]*+)"
_DECIMAL_PATTERN = r"([+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)"


def _anchor_pattern(pattern: str) -> str:
    return rf"\A\p{{IsWhite_Space}}*+{pattern}\p{{IsWhite_Space}}*+\z"


def _cast_if_matches(
    raw_value: Column, pattern: str, safe_chars: str, data_type: str
) -> Column:
    """Cast values that match a pattern, and return null for the rest.

    Most values contain only ``safe_chars``, on which the cast and the pattern agree, so they skip
    the regex.
    """
    is_safe_to_cast = F.ltrim(raw_value, F.lit(safe_chars)) == ""
    matched = F.get(
        F.regexp_extract_all(raw_value, F.lit(_anchor_pattern(pattern)), 1), 0
    )
    return F.when(is_safe_to_cast, raw_value).otherwise(matched).try_cast(data_type)


def parse_integer(raw_value: Column) -> Column:
    """Parse a string such as ``+12``, ``007`` or ``12.0`` as a 64-bit integer; null if invalid."""
    return _cast_if_matches(raw_value, _INTEGER_PATTERN, string.digits, "long")


def parse_decimal(raw_value: Column) -> Column:
    """Parse a string as a double; null if invalid. A very large exponent overflows to infinity."""
    return _cast_if_matches(raw_value, _DECIMAL_PATTERN, string.digits + ".", "double")


def has_fraction(raw_value: Column) -> Column:
    """Check whether a string is a plain decimal with a nonzero fractional part, like ``12.5``."""
    return raw_value.rlike(_anchor_pattern(_FRACTION_PATTERN))


def is_finite(value: Column) -> Column:
    """Check whether a double is neither infinite nor NaN. Null input returns null."""
    return F.abs(value) < float("inf")


def round_two_decimals(value: Column) -> Column:
    """Round to two decimals by scaling by 100, rounding half away from zero and scaling back.

    This matches how SQL engines round doubles. Spark's built-in two-decimal rounding uses the
    decimal representation instead, and gives different results for values such as 1.005.
    """
    return F.round(value * 100) / 100


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if the total is null or 0."""
    return F.try_divide(part, total) * 100


def growth_percent(current: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous``, or null if ``previous`` is null or 0."""
    return percent(current - previous, previous)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def array_sum(values: Column) -> Column:
    """Sum an array of doubles, returning null if any element is null."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def array_literal(values: list, data_type: str) -> Column:
    """Encode model parameters as one literal. ``lit`` would make a JVM call per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def argmax_label(label: Column, score: Column) -> Column:
    """Aggregate to the label with the highest integer score, breaking ties by smallest label."""
    # Bitwise NOT reverses the order of integers and, unlike negation, cannot overflow.
    return F.min(F.struct(F.bitwise_not(score), label.alias("label")))["label"]
