"""Small raw-reading DataFrames built inside tests."""

from __future__ import annotations

import datetime as dt

from fieldlake.schema import RAW_SCHEMA

DEFAULTS = {
    "batch_id": "20250605",
    "sensor_id": "s1",
    "timestamp": "2025-06-05 10:00:00",
    "reading_type": "temperature",
    "value": 20.0,
    "battery_level": 50.0,
    "fw_version": "1.0",
    "msg_seq": 1,
    "rssi": -60,
}


def raw(spark, *rows: dict):
    """Raw readings with every unspecified column taken from ``DEFAULTS``."""
    data = []
    for i, r in enumerate(rows):
        full = {**DEFAULTS, "msg_seq": i + 1, **r}
        data.append(tuple(full[f.name] for f in RAW_SCHEMA.fields))
    return spark.createDataFrame(data, RAW_SCHEMA)


def hourly(start: str, n: int, step_minutes: int = 60) -> list[str]:
    t0 = dt.datetime.fromisoformat(start)
    return [
        (t0 + dt.timedelta(minutes=step_minutes * k)).strftime("%Y-%m-%d %H:%M:%S")
        for k in range(n)
    ]
