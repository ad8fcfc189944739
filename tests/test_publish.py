"""Publishing: read-back equality, reruns, upserts, reprocessing, key types."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

from pyspark.sql import functions as F
from fieldlake.plans import  stages
from fieldlake.schema import ENRICHED_COLUMNS
from fieldlake.session import configure
from fieldlake.sinks import parquet as sinks

from .rows import raw


def _norm(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def bag(df):
    return Counter(tuple(_norm(r[c]) for c in ENRICHED_COLUMNS) for r in df.collect())


def test_compaction_leaves_one_file_and_every_row(spark, scratch):
    path = f"{scratch}/published"
    readings = raw(spark, {}, {}, {"sensor_id": "0042"}).withColumns(
        {"timestamp": F.to_timestamp("timestamp"), "date": F.to_date("timestamp"), "msg_seq": F.lit(1).cast("long")}
    )
    for rows in (readings, readings.where("sensor_id = 's1'")):
        rows.coalesce(1).write.mode("append").partitionBy("date", "sensor_id").parquet(path)
    before = sorted(map(str, sinks.read_published(spark, path).collect()))
    done = {r["sensor_id"]: r[2:] for r in stages.compact_published(spark, path).collect()}
    assert done == {"s1": (2, 1, 4), "0042": (1, 1, 1)}
    assert sorted(map(str, sinks.read_published(spark, path).collect())) == before
    again = stages.compact_published(spark, path).collect()
    assert {r["files_before"] for r in again} == {1}


def test_folders_of_all_dates_are_listed_in_one_job(spark, scratch):
    configure(spark)
    path = os.path.join(scratch, "published")
    rows = spark.range(3 * 40).selectExpr("id AS value", "date_add(DATE'2025-06-01', int(id % 3)) AS date", "id AS sensor_id")
    rows.coalesce(1).write.partitionBy("date", "sensor_id").parquet(path)
    context = spark.sparkContext
    context.setJobGroup("listing", "")
    try:
        stored = sinks.read_published(spark, path)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(context.statusTracker().getJobIdsForGroup("listing")) == 1
    assert stored.select("date", "sensor_id").distinct().count() == 3 * 40
