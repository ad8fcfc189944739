"""What a second query, a second run or a damaged file must not change or lose."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest

from fieldlake.operators.calibration import ACTIVE, builtin_rules, preset
from fieldlake.operators.quality import SchemaMismatch
from fieldlake.plans import stages
from fieldlake.schema import BATCH, ENRICHED_SCHEMA
from fieldlake.sinks import parquet as sinks
from fieldlake.sources import landing as L

from .rows import hourly


def upload(folder, batch, values, **columns):
    os.makedirs(folder, exist_ok=True)
    day = f"{batch[:4]}-{batch[4:6]}-{batch[6:8]}"
    n = len(values)
    table = {
        "sensor_id": ["s1"] * n,
        "timestamp": hourly(f"{day} 08:00:00", n),
        "reading_type": ["temperature"] * n,
        "value": values,
        "battery_level": [90.0] * n,
    }
    pq.write_table(pa.table(table | columns), f"{folder}/{batch}.parquet")


def test_second_run_adds_to_what_was_published(spark, scratch):
    landing, paths = f"{scratch}/landing", stages.RunPaths(f"{scratch}/run")
    rules = builtin_rules(spark)
    os.makedirs(landing)
    assert stages.run_all(spark, landing, rules, paths).count() == 0
    upload(landing, "20250605_gw1", [20.0, 21.0])
    assert stages.run_all(spark, landing, rules, paths).count() == 2
    # The second file holds a late reading of the first day.
    upload(landing, "20250606_gw1", [22.0, 23.0], timestamp=["2025-06-05 20:00:00", "2025-06-06 08:00:00"])
    assert stages.run_all(spark, landing, rules, paths).count() == 2
    for table in (sinks.read_published(spark, paths.published), sinks.read_consolidated(spark, paths.consolidated)):
        assert sorted(r["value"] for r in table.collect()) == [20.0, 21.0, 22.0, 23.0]


def test_batch_that_turns_bad_loses_its_stored_rows(spark, scratch):
    landing, active = f"{scratch}/landing", preset(builtin_rules(spark), ACTIVE)

    def stored():
        manifest = L.read_manifest(spark, landing)
        stages.transform(spark, manifest, L.scan(spark, manifest), active, f"{scratch}/c", f"{scratch}/t").count()
        # Any reader of Parquet finds the batches' rows and nothing else.
        assert ds.dataset(f"{scratch}/t").to_table(["value"])["value"].null_count == 0
        assert ds.dataset(f"{scratch}/c").to_table(["sensor_id"])["sensor_id"].null_count == 0
        rows = sinks.read_batches(spark, f"{scratch}/t", ENRICHED_SCHEMA).count()
        assert ds.dataset(f"{scratch}/t").count_rows() == rows
        return rows

    upload(landing, "20250605_gw1", [20.0, 21.0])
    upload(landing, "20250606_gw1", [20.0])
    upload(landing, "20250607_gw1", [])
    assert stored() == 3
    upload(landing, "20250605_gw1", [20.0, 21.0], timestamp=["2025-06-05 08:00:00", "ERR_RTC"])
    assert stored() == 1


def test_damaged_file_gives_no_rows_and_others_go_on(spark, scratch):
    landing, n = f"{scratch}/landing", 20_000
    upload(landing, "20250606_gw1", [20.0])
    columns = {"sensor_id": ["s1"] * n, "timestamp": [f"t{i}" for i in range(n)], "reading_type": ["temperature"] * n,
               "value": [i * 1.1 for i in range(n)], "battery_level": [1.0] * n}
    path = f"{landing}/20250605_gw1.parquet"
    pq.write_table(pa.table(columns), path, row_group_size=n // 2, use_dictionary=False)
    start = pq.read_metadata(path).row_group(1).column(1).data_page_offset
    # Made-up damage: bytes that no page header can hold.
    with open(path, "r+b") as file:
        file.seek(start)
        file.write(b"\xff" * 200)
    rows = L.scan(spark, L.readable_nonempty(L.read_manifest(spark, landing)))
    assert [r[BATCH] for r in rows.collect()] == ["20250606_gw1"]


def test_text_typed_value_does_not_stop_a_scan(spark, scratch):
    upload(scratch, "20250605_gw1", [20.0, 21.0], value=["20.5", "n/a"])
    rows = L.scan(spark, L.read_manifest(spark, scratch)).collect()
    assert [r["value"] for r in rows] == [20.5, None]
