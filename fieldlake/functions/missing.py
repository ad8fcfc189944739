"""Missing-value tests: null, and NaN for floating-point columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_missing(col: str | Column, floating: bool = True) -> Column:
    """True when the value is null or, for a floating-point column, NaN."""
    c = F.col(col) if isinstance(col, str) else col
    if floating:
        return c.isNull() | F.isnan(c)
    return c.isNull()
