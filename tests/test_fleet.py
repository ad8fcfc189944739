"""Hourly tables and sensor bias against plain computations."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fieldlake.operators import fleet
from fieldlake.plans import transformed

START = dt.datetime(2025, 6, 5)


def test_hours_that_are_not_filled_are_the_observed_ones(spark, odd_dir):
    table = transformed.hourly_sensor_table(spark, odd_dir)
    counts = table.groupBy("sensor_id").agg(
        *(F.count_if(F.col(c).isNotNull() & ~F.array_contains("filled", c)).alias(c) for c in fleet.MODEL_TYPES)
    )
    found = {(r["sensor_id"], c): r[c] for r in counts.collect() for c in fleet.MODEL_TYPES if r[c]}
    observed = transformed.coverage_ratio(spark, odd_dir).where(F.col("reading_type").isin(*fleet.MODEL_TYPES))
    assert found == {(r["sensor_id"], r["reading_type"]): r["observed_hours"] for r in observed.collect()}


def test_bias_is_the_median_deviation_from_the_fleet(spark):
    rng = random.Random(4)
    rows = [
        (START.date() + dt.timedelta(days=d), f"s{s}", kind, rng.uniform(0, 9) + s)
        for d in range(9) for s in range(6) for kind in ("temperature", "humidity") if rng.random() < 0.8
    ] + [(START.date(), "s0", "alone", 5.0)]
    averages, deviations = defaultdict(list), defaultdict(list)
    for date, _, kind, value in rows:
        averages[date, kind].append(value)
    for date, sensor, kind, value in rows:
        deviations[sensor, kind].append(value - statistics.median(averages[date, kind]))
    schema = "date date, sensor_id string, reading_type string, avg_value double"
    found = {(r["sensor_id"], r["reading_type"]): r for r in fleet.sensor_bias(spark.createDataFrame(rows, schema)).collect()}
    assert found.keys() == deviations.keys()
    for key, values in deviations.items():
        assert found[key]["bias"] == pytest.approx(statistics.median(values)) and found[key]["days"] == len(values)
    assert found["s0", "alone"]["bias"] == 0
    assert fleet.sensor_bias(spark.createDataFrame([], schema)).count() == 0


def test_bias_of_the_stored_readings(spark, odd_dir):
    found = transformed.sensor_bias(spark, odd_dir).agg(F.sum("days")).first()[0]
    assert found == transformed.daily_average_across_batches(spark, odd_dir).count()
