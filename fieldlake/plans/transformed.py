"""Jobs over the transformed stage (cleaned and enriched readings).

The transformed stage is derived from the raw readings table on the fly;
:mod:`fieldlake.plans.stages` writes and reads it as a stored table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlake.functions.missing import is_missing
from fieldlake.functions.timestamps import format_iso_utc
from fieldlake.operators import fleet
from fieldlake.operators import quality as Q
from fieldlake.operators.calibration import (
    ACTIVE,
    EXTENDED,
    calibrate,
    out_of_range,
    preset,
    violates,
    with_range,
)
from fieldlake.operators.cleaning import clean, deduplicate, drop_incomplete
from fieldlake.operators.enrich import drop_unparsable_batches, enrich, with_parsed_time
from fieldlake.schema import BATCH, READING_TYPE, SENSOR, SERIES, TIMESTAMP, VALUE
from fieldlake.session import new_run_dir
from fieldlake.sources.tables import readings, rules


def transformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned and enriched readings of every batch whose timestamps all parse."""
    return enrich(clean(readings(spark, tables_dir)), preset(rules(spark, tables_dir), ACTIVE))


def reading_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series and times of the transformed rows, without their values.

    Questions about when readings came need no statistics, medians or averages.
    """
    complete = drop_incomplete(deduplicate(readings(spark, tables_dir)))
    return drop_unparsable_batches(with_parsed_time(complete)).select(
        BATCH, *SERIES, format_iso_utc("_utc").alias("timestamp_iso")
    )


def enrich_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transformed stage."""
    return transformed(spark, tables_dir)


def calibrate_extended(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transformed rows calibrated with the extended preset instead of the active one."""
    ext = preset(rules(spark, tables_dir), EXTENDED)
    out = calibrate(transformed(spark, tables_dir), ext, out="normalized_extended")
    return out.select(
        BATCH, SENSOR, TIMESTAMP, READING_TYPE, "msg_seq", VALUE, "normalized_extended"
    )


def calibrated_daily_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean, minimum and maximum of calibrated values per sensor and type."""
    return transformed(spark, tables_dir).groupBy("date", SENSOR, READING_TYPE).agg(
        F.avg("normalized_value").alias("avg_normalized"),
        F.min("normalized_value").alias("min_normalized"),
        F.max("normalized_value").alias("max_normalized"),
        F.count("*").alias("readings"),
    )


def daily_average_across_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean of corrected values per sensor and type, pooling all batches."""
    return transformed(spark, tables_dir).groupBy("date", SENSOR, READING_TYPE).agg(
        F.avg(VALUE).alias("avg_value"),
        F.count("*").alias("readings"),
        F.countDistinct(BATCH).alias("batches"),
    )


def rolling_calendar_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each series over the seven calendar days ending on each day.

    Rows are first reduced to one (sum, count) per series and day, so the
    window holds one row per day of a series whatever the data volume.
    """
    daily = transformed(spark, tables_dir).groupBy(*SERIES, "date").agg(
        F.sum(VALUE).alias("_sum"), F.count(VALUE).alias("_n")
    )
    week = (
        Window.partitionBy(*SERIES)
        .orderBy(F.unix_date("date"))
        .rangeBetween(-6, Window.currentRow)
    )
    return daily.select(
        *SERIES,
        "date",
        (F.sum("_sum").over(week) / F.sum("_n").over(week)).alias("avg_7d"),
        F.sum("_n").over(week).alias("readings_7d"),
    )


def out_of_range_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transformed rows outside their type's active range."""
    active = preset(rules(spark, tables_dir), ACTIVE)
    return out_of_range(transformed(spark, tables_dir), active).select(
        BATCH, SENSOR, TIMESTAMP, READING_TYPE, "msg_seq", VALUE, "range_low", "range_high"
    )


def range_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-range rows per type under the active preset."""
    return Q.range_violations(
        transformed(spark, tables_dir), preset(rules(spark, tables_dir), ACTIVE)
    )


def range_violations_extended(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-range rows per type under the extended preset."""
    return Q.range_violations(
        transformed(spark, tables_dir), preset(rules(spark, tables_dir), EXTENDED)
    )


def range_violations_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per written date and ruled type: rows, violations and their share."""
    active = preset(rules(spark, tables_dir), ACTIVE)
    ruled = with_range(transformed(spark, tables_dir), active).where(
        F.col("range_low").isNotNull()
    )
    return (
        ruled.groupBy("date", READING_TYPE)
        .agg(F.count("*").alias("rows"), F.count_if(violates()).alias("violations"))
        .withColumn("pct_violations", F.col("violations") * 100.0 / F.col("rows"))
    )


def series_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.series_bounds(reading_times(spark, tables_dir))


def hour_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.hour_grid(reading_times(spark, tables_dir))


def missing_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.missing_hours(reading_times(spark, tables_dir))


def hourly_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.hourly_gaps(reading_times(spark, tables_dir))


def hourly_gaps_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.hourly_gaps_first(reading_times(spark, tables_dir))


def gap_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.gap_episodes(reading_times(spark, tables_dir))


def coverage_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.coverage_ratio(reading_times(spark, tables_dir))


def daily_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.daily_coverage(reading_times(spark, tables_dir))


def time_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.time_coverage(reading_times(spark, tables_dir))


def missing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.missing_rates(transformed(spark, tables_dir))


def anomaly_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.anomaly_rates(transformed(spark, tables_dir))


def partition_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, contributing batches and reading types per (date, sensor) partition."""
    return transformed(spark, tables_dir).groupBy("date", SENSOR).agg(
        F.count("*").alias("rows"),
        F.countDistinct(BATCH).alias("batches"),
        F.countDistinct(READING_TYPE).alias("reading_types"),
    )


def latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' most recent reading and the last battery level it reported.

    Equal times are settled by batch, then by the order of the rolling average,
    in which a missing measure comes last. Both are plain maxima, so a busy
    series is reduced within each task first.
    """
    measures = ["battery_level", "msg_seq", "rssi", "fw_version"]
    ranked = [x for m in measures for x in (F.isnull(m).alias(f"no_{m}"), F.col(m))]
    row = F.struct(TIMESTAMP, BATCH, VALUE, *ranked, "is_outlier", "date", "normalized_value")
    last = transformed(spark, tables_dir).groupBy(*SERIES).agg(
        F.max(row).alias("last"),
        F.max(F.when(~is_missing("battery_level"), row)).alias("charged"),
    )
    return last.select(
        *SERIES,
        *[F.col(f"last.{c}") for c in (TIMESTAMP, BATCH, VALUE, "normalized_value", "is_outlier")],
        F.col("charged.battery_level"),
        F.col(f"charged.{TIMESTAMP}").alias("battery_at"),
    )


def rolling_average_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading's seven-row average, and how many rows of its batch series
    share its time and measures, so that only the tie-breakers order them."""
    tied = Window.partitionBy(
        BATCH, *SERIES, TIMESTAMP, VALUE, "battery_level", "msg_seq", "rssi"
    )
    return transformed(spark, tables_dir).select(
        BATCH, SENSOR, TIMESTAMP, READING_TYPE, VALUE, "battery_level", "fw_version", "msg_seq",
        "rssi", "7d_rolling_avg", F.count("*").over(tied).alias("tied_rows"),
    )


def stream_quality_totals(
    enriched: DataFrame, active_rules: DataFrame, by=(READING_TYPE,)
) -> DataFrame:
    """Per reading type (or ``by``): rows, outliers, out-of-range rows and
    missing batteries."""
    ranged = with_range(enriched, active_rules)
    return ranged.groupBy(*by).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("is_outlier")).alias("outliers"),
        F.count_if(F.coalesce(violates(), F.lit(False))).alias("out_of_range"),
        F.count_if(is_missing("battery_level")).alias("missing_battery"),
    )


def hourly_sensor_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sensor and hour with a column per reading type and short gaps
    filled, as irrigation and forecast models want it."""
    return fleet.hourly_table(transformed(spark, tables_dir))


def sensor_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each sensor reads above or below the fleet, to choose those to calibrate.

    The daily averages are stored first, since medians read them several times.
    """
    path = new_run_dir(spark, "daily-averages")
    daily = daily_average_across_batches(spark, tables_dir).select("date", *SERIES, "avg_value")
    daily.write.parquet(path)
    return fleet.sensor_bias(spark.read.schema(daily.schema).parquet(path))
