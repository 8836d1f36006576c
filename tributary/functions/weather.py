"""Temperature conversion for station readings kept in tenths of a degree Celsius."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_fahrenheit(tenths_celsius: Column) -> Column:
    """``v * 0.1 * (9.0 / 5.0) + 32.0`` in double arithmetic, in that order."""
    return tenths_celsius.cast("double") * F.lit(0.1) * (F.lit(9.0) / F.lit(5.0)) + F.lit(32.0)


def shown(deg_f: Column) -> Column:
    """The value with two decimals and an ``F``: ``77.00F``."""
    return F.format_string("%.2fF", deg_f)
