"""Hand-computed cases for jobs that audit readings and landing files."""

from __future__ import annotations

import datetime as dt

import pytest

from fieldlake.plans import cleaning, transformed

from .rows import hourly, raw

LISTING = (
    "file_name string, batch_id string, arrived_at timestamp, size_bytes bigint, footer_rows bigint, "
    "column_names array<string>, column_types array<string>"
)


def store_readings(spark, folder, *rows):
    raw(spark, *rows).write.parquet(f"{folder}/sensor_readings.parquet")
    spark.createDataFrame(
        [("active", "temperature", 1.0, 0.0, -40.0, 60.0)],
        "preset string, reading_type string, multiplier double, offset_value double, range_low double, range_high double",
    ).write.parquet(f"{folder}/calibration_rules.parquet")


def store_listing(spark, folder, *rows):
    spark.createDataFrame(rows, LISTING).write.parquet(f"{folder}/landing_files.parquet")


def test_flagged_reading_with_its_replacement(spark, scratch):
    times = hourly("2025-06-05 00:00:00", 11)
    store_readings(spark, scratch, *[{"timestamp": t, "value": v} for t, v in zip(times, [10.0] * 10 + [100.0])])
    (row,) = cleaning.outlier_audit(spark, scratch).collect()
    assert (row["timestamp"], row["original_value"], row["replaced_value"]) == (times[-1], 100.0, 10.0)
    assert row["zscore"] == pytest.approx(10**0.5)


def test_reading_delivered_in_two_batches(spark, scratch):
    again = {"msg_seq": 7, "value": 21.5}
    store_readings(
        spark, scratch,
        {"batch_id": "20250605", **again}, {"batch_id": "20250606", **again}, {"batch_id": "20250606", "value": 3.0},
    )
    (row,) = cleaning.cross_batch_repeats(spark, scratch).collect()
    assert (row["msg_seq"], row["batches"], row["copies"]) == (7, 2, 2)
    assert (row["first_batch"], row["last_batch"]) == ("20250605", "20250606")


def test_reading_types_without_a_rule(spark, scratch):
    kinds = ["temperature", "Temperature ", "Temperature ", "wind", None]
    store_readings(spark, scratch, *[{"reading_type": k, "sensor_id": f"s{i}"} for i, k in enumerate(kinds)])
    found = {tuple(r) for r in cleaning.unknown_reading_types(spark, scratch).collect()}
    assert found == {("Temperature ", 2, 2, "temperature"), ("wind", 1, 1, None)}


def test_week_ends_on_each_day_and_skips_gaps(spark, scratch):
    days = {"2025-06-01": 10.0, "2025-06-07": 20.0, "2025-06-08": 60.0}
    store_readings(spark, scratch, *[{"timestamp": f"{d} 10:00:00", "value": v} for d, v in days.items()])
    found = {str(r["date"]): (r["avg_7d"], r["readings_7d"]) for r in transformed.rolling_calendar_week(spark, scratch).collect()}
    assert found == {"2025-06-01": (10.0, 1), "2025-06-07": (15.0, 2), "2025-06-08": (40.0, 2)}
