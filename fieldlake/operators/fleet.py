"""Tables for models and for upkeep, from the readings of a whole fleet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.functions.timestamps import hour_start
from fieldlake.operators.median import exact_group_median
from fieldlake.operators.quality import SERIES, with_instant
from fieldlake.schema import READING_TYPE, SENSOR

MODEL_TYPES = ("temperature", "humidity", "soil_moisture", "light_intensity")
LONGEST_GAP = 6
# A smaller bias is a rounding error of the averages.
LEAST_BIAS = 1e-9


def hourly_table(enriched: DataFrame, types: Sequence[str] = MODEL_TYPES, longest_gap: int = LONGEST_GAP) -> DataFrame:
    """``sensor_id, hour_start``, a column for each of ``types``, and ``filled``.

    An hour's value is the mean of the calibrated readings in it. Up to
    ``longest_gap`` hours without readings, between two hours that have some, get
    values on the straight line between these; ``filled`` names the types for which
    that was done. Longer gaps stay open.

    Readings are reduced to hours first, so a series in its time order is one row an
    hour, however often its sensor reports.
    """
    hours = (
        with_instant(enriched.where(F.col(READING_TYPE).isin(*types)))
        .groupBy(*SERIES, hour_start("_t").alias("hour"))
        .agg(F.avg("normalized_value").alias("value"))
    )
    following = Window.partitionBy(*SERIES).orderBy("hour")
    step = F.timestamp_diff("HOUR", F.col("hour"), F.lead("hour").over(following))
    paired = hours.withColumns({"steps": step, "next": F.lead("value").over(following)})
    gap = F.when(F.col("steps") - 1 <= longest_gap, F.col("steps") - 1).otherwise(0)
    whole = paired.withColumn("k", F.explode(F.sequence(F.lit(0).cast("long"), gap)))
    line = F.col("value") + (F.col("next") - F.col("value")) * F.col("k") / F.col("steps")
    value = F.when(F.col("k") == 0, F.col("value")).otherwise(line)
    is_type = lambda name: F.col(READING_TYPE) == name
    return (
        whole.groupBy(SENSOR, F.timestamp_add("HOUR", F.col("k"), F.col("hour")).alias("hour_start"))
        .agg(
            *(F.max(F.when(is_type(name), value)).alias(name) for name in types),
            F.array_compact(
                F.array(*(F.when(F.max(is_type(name) & (F.col("k") > 0)), F.lit(name)) for name in sorted(types)))
            ).alias("filled"),
        )
    )


def sensor_bias(daily: DataFrame) -> DataFrame:
    """How much higher than the rest of the fleet each sensor reads, by type.

    ``daily`` has one ``avg_value`` per ``date``, sensor and type, and is read
    several times. A day's deviation is that from the median of all sensors; the
    bias is the median of a sensor's deviations, so single odd days don't count.
    """
    days = ["date", READING_TYPE]
    fleet = exact_group_median(daily, days, "avg_value", "fleet_value", count_col=None)
    median = F.median(F.col("avg_value") - F.col("fleet_value"))
    return (
        daily.join(fleet, days)
        .groupBy(*SERIES)
        .agg(median.alias("bias"), F.count("*").alias("days"))
        .withColumn("bias", F.when(F.abs("bias") < LEAST_BIAS, 0.0).otherwise(F.col("bias")))
    )
