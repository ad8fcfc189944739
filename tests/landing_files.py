"""A small landing folder of made-up gateway files, good and broken."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

GOOD = {
    "sensor_id": ["s1", "s2", None],
    "timestamp": ["2025-06-01 10:00:00", "2025-06-01T11:00:00Z", "2025-06-01 12:00:00"],
    "reading_type": ["temperature", "humidity", "temperature"],
    "value": [25.5, 40.2, 20.0],
    "battery_level": [90.0, None, 80.0],
}


def _write(path: str, columns: dict, schema: pa.Schema | None = None) -> None:
    table = pa.table(columns, schema=schema) if schema else pa.table(columns)
    pq.write_table(table, path)


def build(folder: str) -> dict[str, str]:
    """Write the folder; returns file name -> what it is."""
    os.makedirs(folder, exist_ok=True)
    kinds = {}

    def put(name, kind):
        kinds[name] = kind
        return os.path.join(folder, name)

    _write(put("20250601_gw1.parquet", "good"), GOOD)
    no_battery = {k: v for k, v in GOOD.items() if k != "battery_level"}
    _write(put("20250602_gw1.parquet", "no battery column"), no_battery)
    with open(put("20250603_gw1.parquet", "not parquet"), "wb") as f:
        f.write(b"this is not a parquet file")
    _write(
        put("20250604_gw1.parquet", "zero rows"),
        {k: [] for k in GOOD},
        pa.schema([("sensor_id", pa.string()), ("timestamp", pa.string()),
                   ("reading_type", pa.string()), ("value", pa.float64()),
                   ("battery_level", pa.float64())]),
    )
    open(put("20250605_gw1.parquet", "zero bytes"), "wb").close()
    integer_battery = {**GOOD, "battery_level": pa.array([90, 85, None], pa.int64())}
    _write(put("20250606_gw1.parquet", "integer battery"), integer_battery)
    times = pa.array(
        [dt.datetime(2025, 6, 7, 10), dt.datetime(2025, 6, 7, 11), dt.datetime(2025, 6, 7, 12)],
        pa.timestamp("ms"),
    )
    _write(put("20250607_gw1.parquet", "timestamp typed"), {**GOOD, "timestamp": times})
    renamed = {("Value" if k == "value" else k): v for k, v in GOOD.items()}
    _write(put("20250608_gw1.parquet", "renamed value"), renamed)
    with open(put("gw1_manifest.json", "other"), "w") as f:
        f.write("{}")
    with open(put("20250609_gw1.parquet.part", "partial upload"), "wb") as f:
        f.write(b"PAR1 partial")
    return kinds
