"""Enrichment of cleaned readings: dates, UTC times, averages and calibration.

A batch whose cleaned rows contain a timestamp that cannot be parsed is left
out whole; the other batches continue. The daily and the seven-row rolling
averages are computed per series within a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.functions.timestamps import format_iso_utc, parse_utc, written_date
from fieldlake.operators.calibration import calibrate
from fieldlake.schema import BATCH, ENRICHED_COLUMNS, READING_TYPE, SENSOR, TIMESTAMP, VALUE

ROLLING_ROWS = 7


def with_parsed_time(df: DataFrame, text: str = TIMESTAMP) -> DataFrame:
    """Add ``_utc`` (instant or null) and ``date`` (calendar date as written)."""
    return df.withColumn("_utc", parse_utc(text)).withColumn("date", written_date(text))


def unparsable_batches(cleaned: DataFrame, text: str = TIMESTAMP) -> DataFrame:
    """Batches having a row whose timestamp text cannot be parsed:
    ``batch_id, bad_rows, example`` (the smallest such text)."""
    bad = cleaned.where(parse_utc(text).isNull())
    return bad.groupBy(BATCH).agg(
        F.count("*").alias("bad_rows"), F.min(text).alias("example")
    )


def drop_unparsable_batches(parsed: DataFrame) -> DataFrame:
    """Keep only batches whose every row has a parsed ``_utc``.

    Rows that lie together by batch, as after cleaning, stay where they are.
    """
    bad = F.max(F.col("_utc").isNull()).over(Window.partitionBy(BATCH))
    return parsed.withColumn("_bad", bad).where(~F.col("_bad")).drop("_bad")


def series_order(time_col: str = "_utc"):
    """Deterministic order of a series: time, then value and the other
    measures; the firmware version, outlier flag and date break the last ties, so
    that the rolling mean never depends on input order."""
    return [
        F.col(time_col).asc_nulls_last(),
        F.col(VALUE).asc_nulls_last(),
        F.col("battery_level").asc_nulls_last(),
        F.col("msg_seq").asc_nulls_last(),
        F.col("rssi").asc_nulls_last(),
        F.col("fw_version").asc_nulls_last(),
        F.col("is_outlier").asc_nulls_last(),
        F.col("date").asc_nulls_last(),
    ]


def with_averages(df: DataFrame, time_col: str = "_utc", rows: int = ROLLING_ROWS) -> DataFrame:
    """Add ``7d_rolling_avg`` (this row and up to ``rows - 1`` before it in its
    batch series) and ``daily_avg_value`` (batch, written date, sensor, type).

    A series lies within one batch, which is one gateway's file of one day, and
    in one task. Devices without a configured id share one, so the largest
    series grows with their number. Both windows share one shuffle.
    """
    series = [BATCH, SENSOR, READING_TYPE]
    recent = (
        Window.partitionBy(*series)
        .orderBy(*series_order(time_col))
        .rowsBetween(-(rows - 1), Window.currentRow)
    )
    daily = Window.partitionBy(*series, "date")
    return df.withColumn("7d_rolling_avg", F.avg(VALUE).over(recent)).withColumn(
        "daily_avg_value", F.avg(VALUE).over(daily)
    )


def enrich(cleaned: DataFrame, active_rules: DataFrame) -> DataFrame:
    """The transformed stage: cleaned rows of fully parsable batches with
    ``date``, ``daily_avg_value``, ``7d_rolling_avg``, ``normalized_value``,
    the UTC ``timestamp`` and ``timestamp_iso``."""
    parsed = drop_unparsable_batches(with_parsed_time(cleaned))
    averaged = with_averages(parsed)
    calibrated = calibrate(averaged, active_rules)
    out = calibrated.withColumn(TIMESTAMP, F.col("_utc")).withColumn(
        "timestamp_iso", format_iso_utc("_utc")
    )
    return out.select(*ENRICHED_COLUMNS)
