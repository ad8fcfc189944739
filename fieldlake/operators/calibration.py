"""Per-type calibration and valid ranges, driven by a rules table.

A rules table has one row per (preset, reading_type) with ``multiplier``,
``offset_value``, ``range_low`` and ``range_high``. Reading types match
exactly (case and spaces count). A type without a rule is calibrated as the
identity and is never out of range. Rule tables are small and do not grow
with the readings, so they are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.schema import READING_TYPE, VALUE

ACTIVE = "active"
EXTENDED = "extended"

RULE_COLUMNS = ("reading_type", "multiplier", "offset_value", "range_low", "range_high")

# Built-in presets: (preset, reading_type, multiplier, offset, range_low, range_high).
# "active" is the rule set in use; "extended" is the alternative set.
BUILTIN_RULES = [
    ("active", "temperature", 1.02, -0.5, 15.0, 40.0),
    ("active", "humidity", 0.98, 0.3, 10.0, 90.0),
    ("extended", "temperature", 1.02, 0.5, 10.0, 50.0),
    ("extended", "humidity", 0.98, 1.0, 20.0, 90.0),
    ("extended", "soil_moisture", 1.0, 0.0, 0.0, 100.0),
    ("extended", "light_intensity", 1.1, 0.0, 100.0, 2000.0),
]


def builtin_rules(spark: SparkSession) -> DataFrame:
    """The built-in presets as a rules table."""
    return spark.createDataFrame(
        BUILTIN_RULES,
        "preset string, reading_type string, multiplier double, offset_value double, "
        "range_low double, range_high double",
    )


def preset(rules: DataFrame, name: str = ACTIVE) -> DataFrame:
    """The rules of one preset, one row per reading type, ready to broadcast."""
    chosen = (
        rules.where(F.col("preset") == F.lit(name))
        .select(*RULE_COLUMNS)
        .dropDuplicates(["reading_type"])
    )
    return chosen


def calibrate(
    df: DataFrame,
    rules: DataFrame,
    value: str = VALUE,
    out: str = "normalized_value",
) -> DataFrame:
    """``out = value * multiplier + offset_value`` by exact reading type;
    identity (1 and 0) for types without a rule. Row count is unchanged."""
    r = rules.select(
        F.col("reading_type").alias("_rule_type"),
        F.col("multiplier").alias("_mult"),
        F.col("offset_value").alias("_offset"),
    )
    joined = df.join(r, F.col(READING_TYPE) == F.col("_rule_type"), "left")
    return joined.withColumn(
        out,
        F.col(value) * F.coalesce(F.col("_mult"), F.lit(1.0))
        + F.coalesce(F.col("_offset"), F.lit(0.0)),
    ).drop("_rule_type", "_mult", "_offset")


def with_range(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Attach ``range_low``/``range_high`` of the row's type (null without a rule)."""
    r = rules.select(
        F.col("reading_type").alias("_rule_type"), "range_low", "range_high"
    )
    return df.join(r, F.col(READING_TYPE) == F.col("_rule_type"), "left").drop("_rule_type")


def violates(value: str = VALUE):
    """Strictly outside the rule's range; the ends are valid."""
    v = F.col(value)
    return (v < F.col("range_low")) | (v > F.col("range_high"))


def out_of_range(df: DataFrame, rules: DataFrame, value: str = VALUE) -> DataFrame:
    """Rows of a type with a rule whose ``value`` lies outside its range,
    with the range attached."""
    r = rules.select(
        F.col("reading_type").alias("_rule_type"), "range_low", "range_high"
    )
    return (
        df.join(r, F.col(READING_TYPE) == F.col("_rule_type"), "inner")
        .where(violates(value))
        .drop("_rule_type")
    )
