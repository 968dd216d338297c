"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation; none is a Python UDF.
"""

from fraudlake.functions.numeric import as_double, band, decimal_lit
from fraudlake.functions.temporal import (
    ceil_to_minutes,
    day_of_week_sunday0,
    epoch_seconds,
    floor_to_minutes,
    seconds_between,
    timestamp_lit,
    whole_days_between,
)
from fraudlake.functions.text import blank_to_false, strip_spaces

__all__ = [
    "as_double",
    "band",
    "blank_to_false",
    "ceil_to_minutes",
    "day_of_week_sunday0",
    "decimal_lit",
    "epoch_seconds",
    "floor_to_minutes",
    "seconds_between",
    "strip_spaces",
    "timestamp_lit",
    "whole_days_between",
]
