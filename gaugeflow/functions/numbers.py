"""Numeric parsing and cleanup. Missing numbers are always represented as null, never as NaN or infinity."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeflow.functions.arrays import bind

_NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"

# Whitespace, units and separators around an altitude or area on a station sheet, in the order they are stripped.
_MEASURE_STRIP_TOKENS = (" ", "\n", "\t", "km²", "m", ":")


def is_finite(number: Column | str) -> Column:
    """Check for a finite number (null if null). Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(number) < math.inf


def finite_or_null(col_name: str) -> Column:
    """Return the named column with NaN and infinite values replaced by null."""
    return F.when(is_finite(col_name), F.col(col_name))


def parse_numeral(text: Column) -> Column:
    """Parse a plain decimal number as a double. Returns null for anything else, such as `-`, `12,4` or `NaN`."""
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & is_finite(number), number)


def clean_measure(text: Column) -> Column:
    """Parse the numeric value of a station sheet measurement, e.g. ` : 1 250 km²` gives 1250."""
    for token in _MEASURE_STRIP_TOKENS:
        text = F.replace(text, F.lit(token))
    return bind(text, parse_numeral)


def widen(number: Column) -> Column:
    """Cast a float to a double, preserving its decimal representation: 3.61, not 3.609999895095825."""
    return number.cast("string").cast("double")
