"""Rolling and daily averages of each series."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fieldlake.operators.enrich import with_averages, with_parsed_time

from .rows import hourly, raw


def readings(spark, seed=3):
    rng = random.Random(seed)
    rows = []
    for b in ("A", "B"):
        for s, n in (("s1", 40), ("s2", 3), ("hot", 150)):
            for i, t in enumerate(hourly("2025-06-05 00:00:00", n, step_minutes=17)):
                rows.append({"batch_id": b, "sensor_id": s, "timestamp": t,
                             "value": float(rng.randint(0, 9)), "msg_seq": i,
                             "battery_level": rng.choice([None, 50.0])})
                if i % 13 == 0:  # same time and value, different firmware
                    rows.append({"batch_id": b, "sensor_id": s, "timestamp": t,
                                 "value": rows[-1]["value"], "msg_seq": i,
                                 "battery_level": rows[-1]["battery_level"],
                                 "fw_version": None})
    return with_parsed_time(raw(spark, *rows)).withColumn("is_outlier", F.lit(False))


def test_averages_equal_hand_computed_ones(spark):
    df = readings(spark).withColumn("date", F.to_date("_utc")).repartition(3)
    got = with_averages(df).collect()
    series = defaultdict(list)
    for r in got:
        series[r["batch_id"], r["sensor_id"]].append(r)
    for rows in series.values():
        # Nulls last in the order of time, value, battery, counter and firmware.
        rows.sort(key=lambda r: [
            (r[c] is None, r[c] if r[c] is not None else 0)
            for c in ("_utc", "value", "battery_level", "msg_seq", "rssi", "fw_version")
        ])
        for i, r in enumerate(rows):
            last = [x["value"] for x in rows[max(0, i - 6) : i + 1]]
            day = [x["value"] for x in rows if x["date"] == r["date"]]
            assert r["7d_rolling_avg"] == pytest.approx(sum(last) / len(last))
            assert r["daily_avg_value"] == pytest.approx(sum(day) / len(day))
