"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing space characters only (tabs stay)."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def blank_to_false(c: Column | str) -> Column:
    """True when the text is present and not empty, never NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col != F.lit(""), F.lit(False))
