"""Quality checks over the transformed stage.

Hour-level checks never build the full hourly grid of a series: a stray
reading years before the others would make that grid enormous. Gap counts
come from one aggregation (hours spanned minus distinct hours observed),
and missing hours are produced only where they are, by pairing each
observed hour with the next one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.functions.missing import is_missing
from fieldlake.functions.timestamps import hour_start, iso_to_instant
from fieldlake.operators.calibration import out_of_range, violates, with_range
from fieldlake.schema import (
    EXPECTED_LOGICAL_TYPES,
    READING_TYPE,
    SENSOR,
    SERIES,
    VALUE,
    logical_type,
)
from fieldlake.session import keep


def one_hour():
    """A one-hour interval literal."""
    return F.expr("INTERVAL 1 HOUR")


class SchemaMismatch(ValueError):
    """The transformed stage does not have the column types the report needs."""


def type_mismatches(df: DataFrame, expected=EXPECTED_LOGICAL_TYPES) -> list[str]:
    """Every column whose logical type differs from the expected one."""
    types = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, want in expected:
        if name not in types:
            problems.append(f"{name}: expected {want}, column is absent")
            continue
        got = logical_type(types[name])
        if got != want:
            problems.append(f"{name}: expected {want}, found {types[name].simpleString()}")
    return problems


def check_types(df: DataFrame, expected=EXPECTED_LOGICAL_TYPES) -> None:
    """Raise :class:`SchemaMismatch` naming every mismatched column."""
    problems = type_mismatches(df, expected)
    if problems:
        raise SchemaMismatch("schema mismatches found:\n- " + "\n- ".join(problems))


def with_instant(df: DataFrame, out: str = "_t") -> DataFrame:
    """The stored ISO time read back as an instant, to the second."""
    return df.withColumn(out, iso_to_instant("timestamp_iso"))


def range_violations(enriched: DataFrame, rules: DataFrame) -> DataFrame:
    """Out-of-range rows per reading type; types without violations have no row."""
    return out_of_range(enriched, rules).groupBy(READING_TYPE).agg(
        F.count("*").alias("out_of_range_count")
    )


def missing_rates(enriched: DataFrame) -> DataFrame:
    """Percentage of rows missing a value and a battery level, per reading type."""
    n = F.count("*")
    return enriched.groupBy(READING_TYPE).agg(
        (F.count_if(is_missing(VALUE)) * 100.0 / n).alias("pct_missing_value"),
        (F.count_if(is_missing("battery_level")) * 100.0 / n).alias("pct_missing_battery"),
    )


def anomaly_rates(enriched: DataFrame) -> DataFrame:
    """Percentage of rows flagged as outliers per reading type (empty without flags)."""
    if "is_outlier" not in enriched.columns:
        return enriched.sparkSession.createDataFrame(
            [], "reading_type string, pct_anomalous double"
        )
    return enriched.groupBy(READING_TYPE).agg(
        (F.count_if(F.col("is_outlier")) * 100.0 / F.count("*")).alias("pct_anomalous")
    )


def series_bounds(enriched: DataFrame) -> DataFrame:
    """First and last reading time of each (sensor, type) series, to the second."""
    return with_instant(enriched).groupBy(*SERIES).agg(
        F.min("_t").alias("min_t"), F.max("_t").alias("max_t")
    )


def observed_hours(enriched: DataFrame) -> DataFrame:
    """Distinct (sensor, type, hour) with at least one reading."""
    return (
        with_instant(enriched)
        .select(*SERIES, hour_start("_t").alias("hour"))
        .where(F.col("hour").isNotNull())
        .distinct()
    )


def hour_span(enriched: DataFrame) -> DataFrame:
    """Per series: whole hours from the first reading's hour to the last's,
    inclusive, and how many of them hold a reading."""
    t = with_instant(enriched).withColumn("_h", hour_start("_t"))
    return t.groupBy(*SERIES).agg(
        (
            (F.unix_seconds(F.max("_h")) - F.unix_seconds(F.min("_h"))) / 3600 + 1
        ).cast("long").alias("span_hours"),
        F.countDistinct("_h").alias("observed_hours"),
        F.min("_t").alias("min_t"),
        F.max("_t").alias("max_t"),
    )


def hourly_gaps(enriched: DataFrame) -> DataFrame:
    """Missing hours per series (hour-aligned); complete series have no row."""
    span = hour_span(enriched)
    return (
        span.select(
            *SERIES, (F.col("span_hours") - F.col("observed_hours")).alias("missing_hours")
        )
        .where(F.col("missing_hours") > 0)
    )


def hourly_gaps_first(enriched: DataFrame) -> DataFrame:
    """Missing grid points per series with the grid anchored at the first reading.

    On-the-hour starts give the hour-aligned count. An off-hour start puts
    every point between hours, so all ``floor((max - min) / 1h) + 1`` points
    count as missing.
    """
    span = hour_span(enriched)
    on_hour = F.col("min_t") == F.date_trunc("hour", F.col("min_t"))
    points = F.floor(
        (F.unix_seconds(F.col("max_t")) - F.unix_seconds(F.col("min_t"))) / 3600
    ) + 1
    missing = F.when(on_hour, F.col("span_hours") - F.col("observed_hours")).otherwise(points)
    return span.select(*SERIES, missing.cast("long").alias("missing_hours")).where(
        F.col("missing_hours") > 0
    )


def hour_grid(enriched: DataFrame) -> DataFrame:
    """Hourly points ``min_t + k hours`` up to ``max_t`` for each series."""
    # A few small rows become a long grid. Left as they are, one task would make all of it.
    tasks = int(enriched.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = series_bounds(enriched).repartition(tasks)
    return bounds.select(
        *SERIES, F.explode(F.sequence("min_t", "max_t", one_hour())).alias("ts")
    )


def gap_episodes(enriched: DataFrame) -> DataFrame:
    """Maximal runs of missing hours per series: first and last missing hour
    and length. Built from consecutive observed hours, so work follows the
    number of observed hours, never the span."""
    hours = observed_hours(enriched)
    w = Window.partitionBy(*SERIES).orderBy("hour")
    paired = hours.withColumn("_next", F.lead("hour").over(w))
    gaps = paired.where(
        F.col("_next").isNotNull()
        & (F.unix_seconds(F.col("_next")) - F.unix_seconds(F.col("hour")) > 3600)
    )
    return gaps.select(
        *SERIES,
        (F.col("hour") + one_hour()).alias("first_missing"),
        (F.col("_next") - one_hour()).alias("last_missing"),
        (
            (F.unix_seconds(F.col("_next")) - F.unix_seconds(F.col("hour"))) / 3600 - 1
        ).cast("long").alias("hours"),
    )


def missing_hours(enriched: DataFrame) -> DataFrame:
    """Every hour of a series' span without a reading of that series."""
    return gap_episodes(enriched).select(
        *SERIES,
        F.explode(F.sequence("first_missing", "last_missing", one_hour())).alias("hour_start"),
    )


def coverage_ratio(enriched: DataFrame) -> DataFrame:
    """Share of spanned hours that hold a reading, per series."""
    return hour_span(enriched).select(
        *SERIES,
        "span_hours",
        "observed_hours",
        (F.col("observed_hours") / F.col("span_hours")).alias("ratio"),
    )


def daily_coverage(enriched: DataFrame) -> DataFrame:
    """Distinct UTC hours with a reading and rows, per series and UTC day."""
    t = with_instant(enriched)
    return t.groupBy(*SERIES, F.to_date("_t").alias("utc_date")).agg(
        F.countDistinct(hour_start("_t")).alias("hours_observed"),
        F.count("*").alias("readings"),
    )


def time_coverage(enriched: DataFrame) -> DataFrame:
    """First and last record per sensor over all types and the seconds between."""
    t = with_instant(enriched)
    return t.groupBy(SENSOR).agg(
        F.min("_t").alias("first_record"), F.max("_t").alias("last_record")
    ).withColumn(
        "total_coverage_seconds",
        F.unix_seconds("last_record") - F.unix_seconds("first_record"),
    )


@dataclass
class Sections:
    """The quality report's sections, each a small persisted result."""

    out_of_range: DataFrame  # reading_type, out_of_range_count (violating types only)
    missing: DataFrame  # reading_type, pct_missing_value, pct_missing_battery
    anomaly: DataFrame  # reading_type, pct_anomalous
    gaps: DataFrame  # sensor_id, reading_type, missing_hours
    coverage: DataFrame  # sensor_id, first_record, last_record, total_coverage_seconds


def sections(enriched: DataFrame, rules: DataFrame) -> Sections:
    """All sections from three passes over the rows: one aggregation per
    reading type (ranges, missing values and anomalies together), one per
    series and one per sensor. Results are small and persisted, so the
    long-form report and the CSV report share them."""
    ranged = with_range(enriched, rules)
    n = F.count("*")
    per_type = [
        F.count_if(F.coalesce(violates(VALUE), F.lit(False))).alias("out_of_range_count"),
        (F.count_if(is_missing(VALUE)) * 100.0 / n).alias("pct_missing_value"),
        (F.count_if(is_missing("battery_level")) * 100.0 / n).alias("pct_missing_battery"),
    ]
    flagged = "is_outlier" in enriched.columns
    if flagged:
        per_type.append((F.count_if(F.col("is_outlier")) * 100.0 / n).alias("pct_anomalous"))
    by_type = keep(ranged.groupBy(READING_TYPE).agg(*per_type))
    anomaly = (
        by_type.select(READING_TYPE, "pct_anomalous")
        if flagged
        else anomaly_rates(enriched)
    )
    return Sections(
        out_of_range=by_type.where(F.col("out_of_range_count") > 0).select(
            READING_TYPE, "out_of_range_count"
        ),
        missing=by_type.select(READING_TYPE, "pct_missing_value", "pct_missing_battery"),
        anomaly=anomaly,
        gaps=keep(hourly_gaps(enriched)),
        coverage=keep(time_coverage(enriched)),
    )


def quality_report(enriched: DataFrame, rules: DataFrame, parts: Sections | None = None) -> DataFrame:
    """All report sections as long-form rows:
    ``section, sensor_id, reading_type, metric, value``.

    Raises :class:`SchemaMismatch` before any metric when column types are wrong.
    """
    check_types(enriched)
    parts = parts or sections(enriched, rules)
    null_s = F.lit(None).cast("string")

    def rows(df, section, sensor, rtype, metrics):
        out = None
        for metric, expr in metrics:
            part = df.select(
                F.lit(section).alias("section"),
                sensor.alias("sensor_id"),
                rtype.alias("reading_type"),
                F.lit(metric).alias("metric"),
                expr.cast("double").alias("value"),
            )
            out = part if out is None else out.unionByName(part)
        return out

    pieces = [
        rows(parts.out_of_range, "out_of_range", null_s, F.col(READING_TYPE),
             [("out_of_range_count", F.col("out_of_range_count"))]),
        rows(parts.missing, "missing", null_s, F.col(READING_TYPE),
             [("pct_missing_value", F.col("pct_missing_value")),
              ("pct_missing_battery", F.col("pct_missing_battery"))]),
        rows(parts.anomaly, "anomaly", null_s, F.col(READING_TYPE),
             [("pct_anomalous", F.col("pct_anomalous"))]),
        rows(parts.gaps, "hourly_gaps", F.col(SENSOR), F.col(READING_TYPE),
             [("missing_hours", F.col("missing_hours"))]),
        rows(parts.coverage, "coverage", F.col(SENSOR), null_s,
             [("first_record", F.unix_seconds("first_record")),
              ("last_record", F.unix_seconds("last_record")),
              ("total_coverage", F.col("total_coverage_seconds"))]),
    ]
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out
