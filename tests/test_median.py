"""The distributed exact median equals numpy's median on every group."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldlake.operators.median import (
    approx_group_median,
    exact_group_median,
    median_bracket,
    medians_from_bracket,
    narrowed,
)


def groups(seed: int):
    rng = random.Random(seed)
    rows = []
    for g in range(12):
        n = rng.choice([1, 2, 3, 4, 5, 10, 11, 57, 300])
        kind = g % 4
        for _ in range(n):
            if kind == 0:
                v = float(rng.randint(0, 3))  # heavy ties
            elif kind == 1:
                v = rng.gauss(20, 5)
            elif kind == 2:
                v = rng.choice([0.0, 0.0, 0.0, rng.uniform(100, 2000)])  # zeros at night
            else:
                v = rng.choice([-999.0, 9999.0, rng.uniform(0, 1)])
            rows.append((f"g{g}", v))
        rows.append((f"g{g}", None))  # nulls are ignored
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("accuracy, narrow", [(10, False), (10, True), (10_000, True)])
def test_exact_median_matches_numpy(spark, seed, accuracy, narrow):
    rows = groups(seed)
    df = spark.createDataFrame(rows, "g string, value double").repartition(5)
    got = {
        r["g"]: (r["median_value"], r["readings"])
        for r in exact_group_median(df, ["g"], accuracy=accuracy, narrow=narrow).collect()
    }
    expected = {}
    for g in {k for k, _ in rows}:
        vals = [v for k, v in rows if k == g and v is not None]
        expected[g] = (float(np.median(vals)), len(vals))
    assert got.keys() == expected.keys()
    for g in expected:
        assert got[g][1] == expected[g][1]
        assert got[g][0] == pytest.approx(expected[g][0], rel=1e-12, abs=1e-12)


def test_approx_median_rank_within_tolerance(spark):
    rows = groups(7)
    df = spark.createDataFrame(rows, "g string, value double")
    for r in approx_group_median(df, ["g"]).collect():
        vals = sorted(v for k, v in rows if k == r["g"] and v is not None)
        n = len(vals)
        lo = sum(1 for v in vals if v < r["approx_median"]) + 1
        hi = sum(1 for v in vals if v <= r["approx_median"])
        assert r["approx_median"] in vals and r["readings"] == n
        middle = (n + 1) / 2
        assert lo - 1 - 0.01 * n <= middle <= hi + 1 + 0.01 * n


def test_narrowed_band_of_a_large_group_is_small_and_exact(spark):
    """Three million distinct values of one group, shuffled by multiplication."""
    n = 3_000_000
    rows = spark.range(n).select(F.lit("g").alias("g"), ((F.col("id") * 1_234_577) % n).cast("double").alias("v"))
    bracketed = rows.join(rows.groupBy("g").agg(*median_bracket("v", accuracy=100)), "g")
    tight = narrowed(bracketed, ["g"], "v")
    values = tight.where("v between _q[0] and _q[1]").count()
    assert values < n / 1000 < bracketed.where("v between _q[0] and _q[1]").count()
    assert medians_from_bracket(tight, ["g"], "v", "m").first()["m"] == (n - 1) / 2
