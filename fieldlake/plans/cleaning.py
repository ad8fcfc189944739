"""Jobs over the raw readings table: cleaning and its audits.

Each function takes a session and the folder holding the deployment's
tables and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions.missing import is_missing
from fieldlake.functions.timestamps import (
    format_iso_utc,
    format_iso_with_offset,
    parse_utc,
    written_date,
)
from fieldlake.operators import cleaning as C
from fieldlake.operators.enrich import drop_unparsable_batches, unparsable_batches, with_parsed_time
from fieldlake.operators.median import approx_group_median as approx_median_op
from fieldlake.operators.median import exact_group_median
from fieldlake.schema import BATCH, READING_TYPE, SENSOR, TIMESTAMP, VALUE
from fieldlake.sources.tables import readings, rules


def deduplicate_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw readings with exact repeats within a batch removed."""
    return C.deduplicate(readings(spark, tables_dir))


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw readings that have a sensor, a timestamp, a type and a non-NaN value."""
    return C.drop_incomplete(readings(spark, tables_dir))


def _complete_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.drop_incomplete(C.deduplicate(readings(spark, tables_dir)))


def zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deduplicated, complete reading with its z-score in (batch, type)."""
    return C.with_zscore(_complete_distinct(spark, tables_dir))


def group_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median value and size of each (batch, reading type) group."""
    return exact_group_median(
        _complete_distinct(spark, tables_dir), [BATCH, READING_TYPE], VALUE
    )


def approx_group_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based median of each (batch, reading type) group with its exact size."""
    return approx_median_op(_complete_distinct(spark, tables_dir), [BATCH, READING_TYPE])


def clean_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned stage: per batch, repeats and incomplete rows removed,
    outliers (z-score above 3 in batch and type) flagged and set to the median."""
    return C.clean(readings(spark, tables_dir))


def clean_across_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning with all batches pooled: re-sent readings kept once, statistics per type."""
    return C.clean_across_batches(readings(spark, tables_dir))


def outlier_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flagged reading with its original value, replacement and score."""
    cleaned = C.clean(readings(spark, tables_dir), keep_score=True, keep_original=True)
    return cleaned.where("is_outlier").select(
        BATCH,
        SENSOR,
        TIMESTAMP,
        READING_TYPE,
        "msg_seq",
        "original_value",
        F.col(VALUE).alias("replaced_value"),
        "zscore",
    )


def duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, how many raw rows are exact repeats."""
    return C.duplicate_counts(readings(spark, tables_dir))


def cross_batch_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings delivered in more than one batch."""
    return C.cross_batch_repeats(readings(spark, tables_dir)).select(
        SENSOR, TIMESTAMP, READING_TYPE, VALUE, "msg_seq",
        "batches", "copies", "first_batch", "last_batch",
    )


def reject_bad_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches left out of enrichment: cleaned rows with unparsable timestamps."""
    return unparsable_batches(C.drop_incomplete(C.deduplicate(readings(spark, tables_dir))))


def daily_corrected_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, written date, sensor and type: corrected mean, rows and
    how many were corrected, over batches whose timestamps all parse."""
    kept = drop_unparsable_batches(with_parsed_time(C.clean(readings(spark, tables_dir))))
    return kept.groupBy(BATCH, "date", SENSOR, READING_TYPE).agg(
        F.avg(VALUE).alias("avg_value"),
        F.count("*").alias("readings"),
        F.count_if("is_outlier").alias("corrected"),
    )


def outliers_by_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outliers flagged per sensor and reading type over all batches."""
    cleaned = C.clean(readings(spark, tables_dir))
    return (
        cleaned.groupBy(SENSOR, READING_TYPE)
        .agg(F.count("*").alias("rows"), F.count_if("is_outlier").alias("outliers"))
        .withColumn("pct_outliers", F.col("outliers") * 100.0 / F.col("rows"))
    )


def missing_battery_by_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each sensor's cleaned readings without a battery level."""
    cleaned = C.drop_incomplete(C.deduplicate(readings(spark, tables_dir)))
    return (
        cleaned.groupBy(SENSOR)
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_missing("battery_level")).alias("missing_battery"),
        )
        .withColumn("pct_missing_battery", F.col("missing_battery") * 100.0 / F.col("rows"))
    )


def missing_rates_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored reading type (null included), rows and the share missing a
    value or a battery level, before any cleaning."""
    raw = readings(spark, tables_dir)
    return raw.groupBy(READING_TYPE).agg(
        F.count("*").alias("rows"),
        (F.count_if(is_missing(VALUE)) * 100.0 / F.count("*")).alias("pct_missing_value"),
        (F.count_if(is_missing("battery_level")) * 100.0 / F.count("*")).alias(
            "pct_missing_battery"
        ),
    )


def unknown_reading_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading type spellings no rule matches, with the rule type they would
    match once trimmed and lower-cased."""
    raw = readings(spark, tables_dir).where(F.col(READING_TYPE).isNotNull())
    rule_types = rules(spark, tables_dir).select(READING_TYPE).distinct()
    per_type = raw.groupBy(READING_TYPE).agg(
        F.count("*").alias("rows"), F.countDistinct(SENSOR).alias("sensors")
    )
    unknown = per_type.join(rule_types, READING_TYPE, "left_anti")
    normalized = F.lower(F.regexp_replace(F.col(READING_TYPE), r"^\s+|\s+$", ""))
    near = rule_types.select(F.col(READING_TYPE).alias("near_match"))
    return (
        unknown.join(near, normalized == F.col("near_match"), "left")
        .select(READING_TYPE, "rows", "sensors", "near_match")
    )


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw timestamp text with its written date, UTC instant and ISO text."""
    texts = readings(spark, tables_dir).select(F.col(TIMESTAMP).alias("ts_text"))
    distinct = texts.where(F.col("ts_text").isNotNull()).distinct()
    utc = parse_utc("ts_text")
    return distinct.select(
        "ts_text",
        utc.isNotNull().alias("parsed"),
        written_date("ts_text").alias("written_date"),
        utc.alias("utc_time"),
        format_iso_utc(utc).alias("timestamp_iso"),
    )


def iso_with_offset(
    spark: SparkSession, tables_dir: str, offset: str = "+05:30"
) -> DataFrame:
    """Each distinct parsable timestamp text rendered in a fixed offset."""
    texts = readings(spark, tables_dir).select(F.col(TIMESTAMP).alias("ts_text")).distinct()
    utc = parse_utc("ts_text")
    return texts.where(utc.isNotNull()).select(
        "ts_text", format_iso_with_offset(utc, offset).alias("local_iso")
    )

