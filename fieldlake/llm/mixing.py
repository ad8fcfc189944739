"""Sampling of documents so that sources, languages and topics meet target shares.

Iterative proportional fitting: the tokens of each cell (source, language,
topic) are scaled until the totals along every dimension meet their targets.
A document is then kept with its cell's calibrated probability.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.llm.corpus import read_documents
from fieldlake.session import cache_scope, keep

OTHER = "(other)"
ROUNDS, CLOSE = 200, 1e-9
# Targets that contradict each other thin no cell out further than this.
LEAST = 1e-4
DRAWS = 2**40

# Topics by what a text contains; the first that applies counts.
TOPIC_PATTERNS = (
    ("licensing", r"(?i)\blicen[cs]ed?\b"),
    ("contact", r"[\w.]+@[\w.]+"),
    ("tabular", r" \| "),
)
PROSE = "prose"


class Dimension(NamedTuple):
    """A column and the share of the mix wanted for some of its values.

    All other values, nulls included, stand together for the rest. Shares that
    leave no rest divide what the named values have: the others then keep the
    share they have in the input. With ``at_most``, a value that has less than
    its share stays as it is.

    ``limit`` stands instead of shares and holds for every single value except
    null. Where there are too few values for it, they become equal.
    """

    value: Column
    shares: Mapping[str, float] = {}
    at_most: bool = False
    limit: float = 1.0


# The mix for training: no single source above a quarter of all tokens.
SOURCE_LIMIT = 0.25
LANGUAGE_TARGETS = {"en": 0.6, "de": 0.15, "fr": 0.15, "es": 0.1}
TOPIC_LIMITS = {"licensing": 0.02, "contact": 0.02}


def topic_of(text: str, patterns=TOPIC_PATTERNS) -> Column:
    """The topic of a text by the first pattern it contains, else ``prose``."""
    topic = F.lit(PROSE)
    for name, pattern in reversed(patterns):
        topic = F.when(F.col(text).rlike(pattern), F.lit(name)).otherwise(topic)
    return topic


def token_weight(text: str) -> Column:
    """Words of a text, as its weight in the mix; null and empty texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def rake(cells: Mapping[tuple, float], targets: list[tuple[Mapping[str, float], bool]]) -> dict[tuple, float]:
    """Factors for ``cells`` that bring each dimension's totals to its targets.

    A target is the shares of one dimension's values and whether they are upper
    limits. Values without tokens drop out and the others take their share.
    Where targets contradict each other, the factors are those of the last round,
    and no cell is lost.
    """
    fitted = {cell: float(weight) for cell, weight in cells.items() if weight > 0}
    total = sum(fitted.values())
    wanted = []
    for d, (shares, at_most) in enumerate(targets):
        have = dict.fromkeys((cell[d] for cell in fitted), 0.0)
        for cell, weight in fitted.items():
            have[cell[d]] += weight / total
        goal = {v: min(have[v], share) if at_most else share for v, share in shares.items() if v in have}
        if OTHER in have:
            named = sum(goal.values())
            rest = 1 - (named if at_most else sum(shares.values()))
            if rest < CLOSE:
                rest = named * have[OTHER] / (1 - have[OTHER]) if named else 1.0
            goal[OTHER] = rest
        scale = sum(goal.values())
        if not scale:
            goal, scale = have, 1.0
        wanted.append({v: total * share / scale for v, share in goal.items()})
    for _ in range(ROUNDS):
        change = 0.0
        for d, goal in enumerate(wanted):
            have = dict.fromkeys(goal, 0.0)
            for cell, weight in fitted.items():
                have[cell[d]] += weight
            for cell in fitted:
                factor = goal[cell[d]] / have[cell[d]] if have[cell[d]] else 0.0
                change = max(change, abs(factor - 1))
                fitted[cell] = max(fitted[cell] * factor, LEAST * cells[cell]) if factor else 0.0
        if change < CLOSE:
            break
    return {cell: weight / cells[cell] for cell, weight in fitted.items()}


def _cell(dimensions: list[Dimension]) -> list[Column]:
    return [
        F.when(d.value.isin(*d.shares), d.value).otherwise(F.lit(OTHER)) if d.shares else F.lit(OTHER)
        for d in dimensions
    ]


def _by_cell(factors: Mapping[tuple, float], cell: list[Column]) -> Column:
    """The factor of a row's cell; 1 for cells without weight."""
    if not factors:
        return F.lit(1.0)
    known = F.create_map(
        *itertools.chain.from_iterable((F.lit("\x1f".join(c)), F.lit(factor)) for c, factor in factors.items())
    )
    return F.coalesce(F.try_element_at(known, F.concat_ws("\x1f", *cell)), F.lit(1.0))


def _fit(sums: DataFrame, dimensions: list[Dimension]) -> tuple[list[Dimension], dict[tuple, float]]:
    """Factors by cell, and the dimensions with the values held at their limit.

    Holding one value back raises the others, so the mix is fitted again until
    no value is above its limit. Fewer than ``1 / limit`` values can be held.
    """
    names = [f"_dimension_{i}" for i in range(len(dimensions))]
    while True:
        cell = _cell([d._replace(value=F.col(n)) for d, n in zip(dimensions, names, strict=True)])
        rows = sums.groupBy(*(k.alias(n) for k, n in zip(cell, names, strict=True))).agg(F.sum("_weight").alias("_weight"))
        cells = {tuple(r[n] for n in names): r["_weight"] or 0 for r in rows.collect()}
        factors = rake(cells, [(d.shares, d.at_most) for d in dimensions])
        total = sum(factors[c] * cells[c] for c in factors)
        fitted, held = list(dimensions), False
        for i, (d, name) in enumerate(zip(dimensions, names, strict=True)):
            room = math.ceil(1 / d.limit) - 1 - len(d.shares)
            if room <= 0 or not total:
                continue
            above = (
                sums.where(F.col(name).isNotNull() & ~F.col(name).isin(*d.shares))
                .groupBy(name)
                .agg(F.sum(F.col("_weight") * _by_cell(factors, cell)).alias("_weight"))
                .where(F.col("_weight") > d.limit * total * (1 + 1e-6))
                .orderBy(F.desc("_weight"), name)
                .limit(room)
                .collect()
            )
            if above:
                fitted[i] = d._replace(shares={**d.shares, **{r[name]: d.limit for r in above}})
                held = True
        if not held:
            return dimensions, factors
        dimensions = fitted


def mix(
    documents: DataFrame,
    dimensions: list[Dimension],
    weight: Column,
    seed: int = 0,
) -> DataFrame:
    """``documents`` with ``probability`` and ``sampled`` columns.

    The cells are as many as the named values and limits allow, however many
    values the data hold, and only their sums of ``weight`` reach the driver.
    The most wanted cell is kept whole. The draw
    depends on ``doc_id`` and ``seed`` alone: a repeated run, and a repeated
    row, has the same outcome. A row without weight has the probability of its cell.
    """
    for d in dimensions:
        if sum(d.shares.values()) > 1 + 1e-9 or min(d.shares.values(), default=0) < 0:
            raise ValueError("target shares must be positive and sum to 1 at most")
        if d.shares and d.limit < 1:
            raise ValueError("a dimension has either shares or a limit for every value")
    # Where a limit may hold any value back, the sums keep all values apart.
    apart = [d.value if d.limit < 1 else k for d, k in zip(dimensions, _cell(dimensions), strict=True)]
    names = [f"_dimension_{i}" for i in range(len(apart))]
    with cache_scope():
        sums = keep(
            documents.select(*(k.alias(n) for k, n in zip(apart, names, strict=True)), weight.alias("_weight"))
            .groupBy(*names)
            .agg(F.sum("_weight").alias("_weight"))
        )
        dimensions, factors = _fit(sums, dimensions)
    most = max(factors.values(), default=1.0)
    probability = _by_cell({cell: factor / most for cell, factor in factors.items()}, _cell(dimensions))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(DRAWS)) / F.lit(DRAWS)
    return documents.withColumn("probability", probability).withColumn("sampled", draw < F.col("probability"))


def mix_documents(documents: DataFrame) -> DataFrame:
    """Documents mixed by source, language and topic to this module's targets."""
    return mix(
        documents,
        [
            Dimension(F.col("source"), limit=SOURCE_LIMIT),
            Dimension(F.col("lang"), LANGUAGE_TARGETS),
            Dimension(topic_of("text"), TOPIC_LIMITS, at_most=True),
        ],
        token_weight("text"),
    )


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's probability of being sampled and the outcome."""
    documents = read_documents(spark, tables).select("doc_id", "text", "source", "lang")
    return mix_documents(documents).select("doc_id", "source", "lang", "probability", "sampled")
