"""Exact and approximate group medians that never hold a whole group in one task.

``F.median`` keeps every distinct value of a group in one aggregation
buffer. Reading types are few, so a (batch, type) group -- or a type over
all batches -- can hold a large share of all rows. The exact median here
instead:

1. brackets the middle ranks of each group with ``percentile_approx``
   (mergeable sketches, combined map-side);
2. counts, in one partially aggregated shuffle, the rows below the bracket
   and each distinct value inside it;
3. walks the cumulative counts of that narrow band -- a few distinct values
   per group -- to the exact middle value(s).

The bracket is twice as wide as the sketch's rank error, so it always
contains the middle ranks, and the band holds about ``4 / accuracy`` of a
group's rows. Where groups span a whole corpus, that band grows, too:
:func:`narrowed` brackets the middle ranks again within it, which leaves about one
row in a million.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000


def median_bracket(value: str, accuracy: int = DEFAULT_ACCURACY):
    """Aggregate expressions giving a group's size and a value bracket that
    contains its middle ranks; combine them with other per-group aggregates
    so the bracket costs no extra pass."""
    margin = 2.0 / accuracy
    return [
        F.count(value).alias("_n"),
        F.percentile_approx(
            value, [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy
        ).alias("_q"),
    ]


# A band is narrowed to a few of so many steps of its ranks.
_STEPS = 1000


def narrowed(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``rows`` with a tighter bracket ``_q`` of their group's middle ranks.

    One partially aggregated shuffle; each group keeps a sketch of fixed size. Groups
    that grow with the data are few, so every task gets all their brackets.
    """
    v, lo, hi = F.col(value), F.col("_q")[0], F.col("_q")[1]
    steps = [i / _STEPS for i in range(_STEPS + 1)]
    band = (
        rows.where(v <= hi)
        .groupBy(*keys)
        .agg(
            F.max("_n").alias("_n"), F.max("_q").alias("_q"),
            F.count_if(v < lo).alias("_below"), F.count_if(v >= lo).alias("_m"),
            F.percentile_approx(F.when(v >= lo, v), steps, DEFAULT_ACCURACY).alias("_grid"),
        )
    )
    # Two steps more on either side than the ranks need cover the sketch's error.
    first, last = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    step = lambda rank: (rank - F.col("_below")) * _STEPS / F.col("_m")
    below, above = (F.floor(step(first)) - 2).cast("int"), (F.ceil(step(last)) + 2).cast("int")
    edges = F.array(
        F.when(below >= 0, F.get("_grid", below)).otherwise(lo), F.when(above <= _STEPS, F.get("_grid", above)).otherwise(hi)
    )
    return rows.drop("_q").join(F.broadcast(band.select(*keys, edges.alias("_q"))), list(keys))


def medians_from_bracket(
    rows: DataFrame, keys: Sequence[str], value: str, out: str
) -> DataFrame:
    """Exact medians from rows that carry their group's ``_n`` and ``_q``.

    One partially aggregated shuffle counts the rows below the bracket and
    each distinct value inside it; a window over those few rows per group
    walks the cumulative counts to the middle value(s).
    """
    keys = list(keys)
    v, lo, hi = F.col(value), F.col("_q")[0], F.col("_q")[1]
    pos = F.when(v < lo, F.lit(-1)).when(v > hi, F.lit(1)).otherwise(F.lit(0))
    r1 = ((F.col("_n") + 1) / 2).cast("long")
    r2 = (F.col("_n") / 2).cast("long") + 1
    counts = (
        rows.where(v.isNotNull())
        .select(*keys, pos.alias("_pos"), F.when(pos == 0, v).alias("_bv"),
                r1.alias("_r1"), r2.alias("_r2"))
        .where(F.col("_pos") <= 0)
        .groupBy(*keys, "_pos", "_bv", "_r1", "_r2")
        .agg(F.count("*").alias("_c"))
    )
    # Rank interval (cum - c, cum] of each band value; the row for values below
    # the band sorts first and carries their total count.
    w = Window.partitionBy(*keys).orderBy("_pos", "_bv").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = counts.withColumn("_cum", F.sum("_c").over(w)).where(F.col("_pos") == 0)

    def covers(rank: str):
        return (F.col("_cum") - F.col("_c") < F.col(rank)) & (F.col("_cum") >= F.col(rank))

    picked = ranked.groupBy(*keys).agg(
        F.max(F.when(covers("_r1"), F.col("_bv"))).alias("_m1"),
        F.max(F.when(covers("_r2"), F.col("_bv"))).alias("_m2"),
    )
    return picked.select(*keys, ((F.col("_m1") + F.col("_m2")) / 2).alias(out))


def exact_group_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "value",
    out: str = "median_value",
    count_col: str | None = "readings",
    accuracy: int = DEFAULT_ACCURACY,
    narrow: bool = False,
) -> DataFrame:
    """One row per group: the exact median of ``value`` (nulls ignored).

    The median is the middle value, or the mean of the two middle values for
    an even count, as numpy and pandas define it. ``narrow`` is for groups that
    grow with the whole data set.
    """
    keys = list(keys)
    rows = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    bracket = rows.groupBy(*keys).agg(*median_bracket("_v", accuracy))
    bracketed = rows.join(bracket, keys)
    medians = medians_from_bracket(narrowed(bracketed, keys, "_v") if narrow else bracketed, keys, "_v", out)
    result = medians.join(bracket.select(*keys, "_n"), keys)
    if count_col:
        return result.withColumnRenamed("_n", count_col)
    return result.drop("_n")


def approx_group_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "value",
    out: str = "approx_median",
    count_col: str | None = "readings",
    accuracy: int = 10_000,
) -> DataFrame:
    """One row per group: a group value whose rank lies within ``n / accuracy``
    of the middle, from a mergeable quantile sketch, with the exact count."""
    agg = [F.percentile_approx(value, 0.5, accuracy).alias(out)]
    if count_col:
        agg.append(F.count(value).alias(count_col))
    return df.where(F.col(value).isNotNull()).groupBy(*keys).agg(*agg)
