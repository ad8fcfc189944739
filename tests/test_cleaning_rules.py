"""Hand-computed cases for cleaning, enrichment and quality rules."""

from __future__ import annotations

import math
import re

import pytest
from fieldlake.operators import quality as Q
from fieldlake.operators.calibration import ACTIVE, EXTENDED, builtin_rules, preset

from .rows import raw


def by_value(df, col="value"):
    return sorted(r[col] for r in df.collect())


def test_even_median(spark):
    from fieldlake.operators.median import exact_group_median

    df = raw(spark, *[{"value": v, "msg_seq": i} for i, v in enumerate([1.0, 2.0, 3.0, 10.0])])
    row = exact_group_median(df, ["batch_id", "reading_type"]).first()
    assert row["median_value"] == 2.5 and row["readings"] == 4


def test_extended_preset_differs_from_active(spark):
    rules = builtin_rules(spark)
    active = {r["reading_type"]: r for r in preset(rules, ACTIVE).collect()}
    extended = {r["reading_type"]: r for r in preset(rules, EXTENDED).collect()}
    assert active["temperature"]["offset_value"] == -0.5
    assert extended["temperature"]["offset_value"] == 0.5
    assert "light_intensity" in extended and "light_intensity" not in active


def test_impossible_dates_do_not_parse(spark):
    from fieldlake.functions.timestamps import is_parsable

    texts = ["2025-02-30 10:00:00", "2025-02-28 25:00:00", "31/03/2025 10:07", "--",
             "2025-03-10", "2025-03-10T14:00:00.387", "2025-03-10 14:00:00-03:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["ok"] for r in df.select("t", is_parsable("t").alias("ok")).collect()}
    assert got == {
        "2025-02-30 10:00:00": False,
        "2025-02-28 25:00:00": False,
        "31/03/2025 10:07": False,
        "--": False,
        "2025-03-10": False,
        "2025-03-10T14:00:00.387": True,
        "2025-03-10 14:00:00-03:00": True,
    }


def test_offset_rendering(spark):
    from fieldlake.functions.timestamps import format_iso_with_offset, parse_utc

    df = spark.createDataFrame([("2025-03-05 20:00:00",)], "t string")
    row = df.select(
        format_iso_with_offset(parse_utc("t"), "+05:30").alias("a"),
        format_iso_with_offset(parse_utc("t"), "-03:00").alias("b"),
        format_iso_with_offset(parse_utc("t"), "Z").alias("c"),
    ).first()
    assert (row["a"], row["b"], row["c"]) == (
        "2025-03-06T01:30:00+0530", "2025-03-05T17:00:00-0300", "2025-03-05T20:00:00+0000"
    )


def test_type_check_lists_every_mismatch(spark):
    df = spark.createDataFrame(
        [("s1", "2025-06-05T12:00:00Z", 1, "temperature", 85)],
        "sensor_id string, timestamp_iso string, value int, reading_type string, "
        "battery_level bigint",
    )
    with pytest.raises(Q.SchemaMismatch) as err:
        Q.check_types(df)
    assert "value" in str(err.value) and "battery_level" in str(err.value)
    assert "reading_type" not in str(err.value)


def joins_and_moves(df):
    """How often the plan merges sorted tables, and by what it deals out rows."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("SortMergeJoin"), re.findall(r"Exchange hashpartitioning\((\w+)", plan)
