"""Landing folder: footers, gate, tolerant scan and ingest with a progress mark."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from fieldlake.sources import landing as L

from . import landing_files


def test_manifest_reads_footers_only(spark, scratch):
    folder = os.path.join(scratch, "landing")
    landing_files.build(folder)
    m = {r["file_name"]: r for r in L.read_manifest(spark, folder).collect()}
    assert set(m) == {
        "20250601_gw1.parquet", "20250602_gw1.parquet", "20250603_gw1.parquet",
        "20250604_gw1.parquet", "20250605_gw1.parquet", "20250606_gw1.parquet",
        "20250607_gw1.parquet", "20250608_gw1.parquet", "gw1_manifest.json",
        "20250609_gw1.parquet.part",
    }
    assert m["20250601_gw1.parquet"]["footer_rows"] == 3
    assert m["20250603_gw1.parquet"]["column_names"] is None
    assert m["20250605_gw1.parquet"]["size_bytes"] == 0
    assert m["20250604_gw1.parquet"]["footer_rows"] == 0
    assert m["20250606_gw1.parquet"]["column_types"][4] == "int64"
    assert m["20250607_gw1.parquet"]["column_types"][1] == "timestamp[ms]"
    assert m["gw1_manifest.json"]["batch_id"] is None


def test_gate_and_scan(spark, scratch):
    folder = os.path.join(scratch, "landing")
    landing_files.build(folder)
    manifest = L.read_manifest(spark, folder)
    g = {r["batch_id"]: (r["readable"], r["accepted"], r["missing"])
         for r in L.gate(manifest).collect()}
    assert g["20250601_gw1"] == (True, True, [])
    assert g["20250602_gw1"] == (True, False, ["battery_level"])
    assert g["20250603_gw1"] == (False, False, [])
    assert g["20250604_gw1"] == (True, True, [])
    assert g["20250605_gw1"] == (False, False, [])
    assert g["20250608_gw1"] == (True, False, ["value"])
    assert "20250609_gw1" not in g  # a partial upload is not a Parquet batch

    rows = L.scan(spark, L.readable_nonempty(L.parquet_files(manifest)))
    by_batch = {r["batch_id"]: r["n"] for r in rows.groupBy("batch_id").agg(
        F.count("*").alias("n")).collect()}
    assert by_batch == {b: 3 for b in ("20250601_gw1", "20250602_gw1", "20250606_gw1",
                                       "20250607_gw1", "20250608_gw1")}
    ints = rows.where("batch_id = '20250606_gw1'").orderBy("msg_seq", "sensor_id")
    assert sorted(r["battery_level"] for r in ints.collect() if r["battery_level"]) == [85.0, 90.0]
    ts = sorted(r["timestamp"] for r in rows.where("batch_id = '20250607_gw1'").collect())
    assert ts == ["2025-06-07 10:00:00", "2025-06-07 11:00:00", "2025-06-07 12:00:00"]
    assert rows.where("batch_id = '20250608_gw1'").where(F.col("value").isNotNull()).count() == 0
    assert rows.where("batch_id = '20250602_gw1'").where(
        F.col("battery_level").isNotNull()).count() == 0


def test_tolerant_outcomes(spark, scratch):
    folder = os.path.join(scratch, "landing")
    landing_files.build(folder)
    manifest = L.read_manifest(spark, folder)
    rows = L.scan(spark, L.readable_nonempty(L.parquet_files(manifest)), keep_file_name=True)
    out = {r["file_name"]: (r["status"], r["rows_read"], r["footer_rows"])
           for r in L.file_outcomes(manifest, rows).collect()}
    assert out["20250601_gw1.parquet"] == ("read", 3, 3)
    assert out["20250603_gw1.parquet"] == ("unreadable", 0, None)
    assert out["20250604_gw1.parquet"] == ("empty", 0, 0)
    assert out["20250605_gw1.parquet"] == ("unreadable", 0, None)
    assert len(out) == 8

