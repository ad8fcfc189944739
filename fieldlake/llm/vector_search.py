"""Exact search for the vectors with the highest inner product.

MaxScore on vector components: a query's components are its terms, and each
has a bound on what it can add within a shard. The terms with large bounds are
essential and scored for every candidate; the others are added only for
candidates that could still reach the best few. The shards' results are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlake.llm.corpus import read_embeddings

SHARD_ROWS = 8_192
QUERY_BLOCK_ROWS = 1_024
STEPS = 256
# Sums up to this size are exact in double precision.
EXACT = 2**53
LONGEST = 2**63 - 1


def _usable(vector: str) -> Column:
    """Whether a vector and all its components are there and finite."""
    return F.col(vector).isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Components in whole steps; a shorter vector has no further terms."""
    rows = np.zeros((len(vectors), width))
    for i, vector in enumerate(vectors):
        rows[i, : len(vector)] = np.floor(STEPS * np.asarray(vector, np.float64))
    return rows


def best_of_shard(query: np.ndarray, candidates: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> np.ndarray:
    """Indexes of candidates among which are all of the ``k`` best and their ties.

    ``low`` and ``high`` bound each column of ``candidates``.
    """
    if len(candidates) <= k or not len(query):
        return np.arange(len(candidates))
    most, least = np.maximum(query * low, query * high), np.minimum(query * low, query * high)
    order = np.argsort(least - most, kind="stable")
    reach = np.cumsum((most - least)[order])
    essential = order[: np.searchsorted(reach, 0.75 * reach[-1]) + 1]
    others = np.setdiff1d(order, essential)
    partial = candidates[:, essential] @ query[essential]
    leaders = np.argpartition(-partial, k - 1)[:k]
    threshold = (candidates[leaders] @ query).min()
    return np.flatnonzero(partial + most[others].sum() >= threshold)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """Each query's ``k`` best other vectors: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``. Components are floored to whole
    256ths and the score is their integer inner product, held within 64 bits;
    ties go to the smaller ``vec_id``. Vectors that are null or hold a null or
    non-finite component take no part. Queries in blocks meet candidates in
    shards of fixed size, so no task holds more than one of each.
    """
    usable = vectors.select("vec_id", "embedding").where(_usable("embedding") & F.col("vec_id").isNotNull())
    queries = usable.where(is_query)
    shards = max(1, math.ceil(usable.count() / SHARD_ROWS))
    blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK_ROWS))

    def spread(rows: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        place = F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).cast("int")
        return rows.select(
            place.alias(own), F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))).alias(other), "vec_id", "embedding"
        )

    def search(asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(asked) and len(given):
            width = max(map(len, [*asked["embedding"], *given["embedding"]]))
            queries, candidates = _matrix(asked["embedding"], width), _matrix(given["embedding"], width)
            ids = given["vec_id"].to_numpy()
            low, high = candidates.min(axis=0, initial=0), candidates.max(axis=0, initial=0)
            exact = width * np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) < EXACT
            for query_id, query in zip(asked["vec_id"], queries, strict=True):
                if exact:
                    # One place more, as the query itself may be among the best.
                    own = int((ids == query_id).sum())
                    rows = best_of_shard(query, candidates, low, high, k + own)
                    scores = (candidates[rows] @ query).astype(np.int64)
                else:
                    rows, whole = np.arange(len(ids)), [int(x) for x in query]
                    scores = np.array([
                        max(-LONGEST, min(LONGEST, sum(int(x) * y for x, y in zip(row, whole, strict=True))))
                        for row in candidates
                    ], np.int64)
                rows, scores = rows[ids[rows] != query_id], scores[ids[rows] != query_id]
                best = np.lexsort((ids[rows], -scores))[:k]
                found["query_id"] += [query_id] * len(best)
                found["vec_id"] += ids[rows[best]].tolist()
                found["score"] += scores[best].tolist()
        return pd.DataFrame(found)

    of_shards = (
        spread(queries, "block", blocks, "shard", shards).groupBy("shard", "block")
        .cogroup(spread(usable, "shard", shards, "block", blocks).groupBy("shard", "block"))
        .applyInPandas(search, "query_id bigint, vec_id bigint, score bigint")
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        of_shards.withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest of every fiftieth vector among all others."""
    return nearest(read_embeddings(spark, tables), F.col("vec_id") % 50 == 0)
