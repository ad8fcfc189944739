"""Column expressions built from Spark's own functions (no Python UDFs)."""

from fieldlake.functions.missing import is_missing
from fieldlake.functions.timestamps import (
    format_iso_utc,
    format_iso_with_offset,
    hour_start,
    is_parsable,
    parse_utc,
    written_date,
)

__all__ = [
    "format_iso_utc",
    "format_iso_with_offset",
    "hour_start",
    "is_missing",
    "is_parsable",
    "parse_utc",
    "written_date",
]
