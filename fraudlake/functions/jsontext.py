"""Expressions over JSON text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_text_fields(c: Column | str, keys: list[str]) -> Column:
    """Parse a JSON object once into a struct of the keys' values as text.

    A NULL column, a missing key or a JSON null gives NULL; a number keeps
    its literal text and a nested value its JSON text.
    """
    col = F.col(c) if isinstance(c, str) else c
    schema = ", ".join(f"`{k}` string" for k in keys)
    return F.from_json(col, schema)


def is_decimal_text(c: Column) -> Column:
    """True when the text reads as a decimal number (surrounding spaces allowed)."""
    return c.try_cast("decimal(38,10)").isNotNull()


def object_keys(c: Column | str) -> Column:
    """Top-level keys of a JSON object, NULL for a NULL or non-object value."""
    col = F.col(c) if isinstance(c, str) else c
    return F.json_object_keys(col)
