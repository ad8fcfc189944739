"""Readers for the tables a deployment keeps next to its landing folder.

``tables_dir`` holds one Parquet dataset per table:

- ``sensor_readings``: raw rows of every readable, non-empty landing batch;
- ``landing_files``: the landing folder listing with each file's footer;
- ``calibration_rules``: rule presets;
- ``ingest_marks``: progress marks left by earlier ingest runs.

Readers return lazy DataFrames; column pruning and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.schema import RAW_COLUMNS, RAW_SCHEMA
from fieldlake.session import configure


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw readings in the canonical column order and types."""
    df = read_table(spark, tables_dir, "sensor_readings")
    present = set(df.columns)
    cols = [
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in RAW_SCHEMA.fields
    ]
    return df.select(*cols).select(*RAW_COLUMNS)


def landing_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files")


def rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "calibration_rules")


def marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ingest_marks")
