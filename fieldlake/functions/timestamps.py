"""Timestamp text handling for gateway readings.

Gateways write times as ``yyyy-MM-dd HH:mm:ss`` or with ``T`` between date
and time, with an optional fraction of a second and an optional ``Z`` or
``+HH:MM``/``-HH:MM`` suffix. Text without a suffix is UTC. Anything else,
and impossible dates such as ``2025-02-30``, is unparsable.

All functions return Spark columns, so parsing stays inside whole-stage
code generation. Jobs run with the session time zone set to UTC
(:func:`fieldlake.session.configure`), which the ISO formatting relies on.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp text: date, space or T, time, optional fraction, optional zone.
TIMESTAMP_TEXT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)
_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc(text: str | Column) -> Column:
    """The UTC instant of a timestamp text (fraction kept), or null.

    Text without a zone suffix gets ``Z`` so the result never depends on the
    session time zone.
    """
    t = _col(text)
    zoned = F.when(t.rlike(_ZONE_SUFFIX), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(TIMESTAMP_TEXT_PATTERN), F.try_to_timestamp(zoned)).cast(
        "timestamp"
    )


def is_parsable(text: str | Column) -> Column:
    """True when :func:`parse_utc` yields an instant; false for null text too."""
    return F.coalesce(parse_utc(text).isNotNull(), F.lit(False))


def written_date(text: str | Column) -> Column:
    """The calendar date as written, before any offset is applied; null if unparsable."""
    t = _col(text)
    return F.when(parse_utc(t).isNotNull(), F.substring(t, 1, 10).try_cast("date"))


def format_iso_utc(ts: str | Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss+0000`` for an instant, fraction dropped."""
    return F.concat(F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+0000"))


def offset_minutes(offset: str) -> int:
    """Minutes east of UTC of a fixed offset written ``+HH:MM``, ``-HHMM`` or ``Z``."""
    if offset in ("Z", "z", "+00:00", "-00:00"):
        return 0
    m = re.fullmatch(r"([+-])([0-9]{2}):?([0-9]{2})", offset)
    if not m:
        raise ValueError(f"offset must look like +05:30, got {offset!r}")
    minutes = int(m.group(2)) * 60 + int(m.group(3))
    return minutes if m.group(1) == "+" else -minutes


def format_iso_with_offset(ts: str | Column, offset: str = "+05:30") -> Column:
    """``yyyy-MM-ddTHH:mm:ss+HHMM``: the instant shown in a fixed offset.

    The local time is the UTC time shifted by the offset and the suffix names
    the offset itself, so ``2025-03-05 20:00:00`` UTC with ``+05:30`` gives
    ``2025-03-06T01:30:00+0530``.
    """
    minutes = offset_minutes(offset)
    sign = "+" if minutes >= 0 else "-"
    suffix = f"{sign}{abs(minutes) // 60:02d}{abs(minutes) % 60:02d}"
    shifted = _col(ts) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes), F.lit(0))
    return F.concat(F.date_format(shifted, "yyyy-MM-dd'T'HH:mm:ss"), F.lit(suffix))


def hour_start(ts: str | Column) -> Column:
    """The instant truncated to the whole UTC hour."""
    return F.date_trunc("hour", _col(ts))


def iso_to_instant(iso_text: str | Column) -> Column:
    """Read stored ISO text back as an instant, to the second."""
    return parse_utc(
        F.regexp_replace(_col(iso_text), r"([+-][0-9]{2})([0-9]{2})$", "$1:$2")
    )
