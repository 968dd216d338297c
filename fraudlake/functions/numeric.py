"""Numeric expressions: exact decimal literals, doubles and bands."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_lit(value: str, precision: int, scale: int) -> Column:
    """A decimal literal of an exact type, so comparisons stay decimal."""
    return F.lit(Decimal(value)).cast(f"decimal({precision},{scale})")


def as_double(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("double")


def band(c: Column, thresholds: list[tuple[Column, str]], otherwise: str) -> Column:
    """First label whose threshold ``c >= threshold`` holds, else ``otherwise``."""
    expr = None
    for threshold, label in thresholds:
        expr = F.when(c >= threshold, F.lit(label)) if expr is None else expr.when(
            c >= threshold, F.lit(label)
        )
    return expr.otherwise(F.lit(otherwise)) if expr is not None else F.lit(otherwise)
