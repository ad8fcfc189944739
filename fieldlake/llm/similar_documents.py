"""Groups of documents with nearly the same wording, by an exact similarity join.

A document is the set of its runs of five words. Two documents link when at
least 4 in 5 of all their runs are common to both. The join tells small sets
from large ones. A small set lists its subsets of the size that any match must
share, so that matches meet in a subset. A large set looks through the inverted
lists of its rarest runs. The boundary is where listing subsets would cost more
than reading lists.

Within a list, or under a subset, every document is compared with the most
central one, not with all others. What is in one group already needs no further
comparison; the rest is compared pair by pair in the end, so no link is lost.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.llm import key_exchange as exchange
from fieldlake.llm.corpus import group_count, read_documents, text_bytes
from fieldlake.llm.word_hashes import hash_words
from fieldlake.session import new_run_dir

RUN_WORDS = 5
SHARED, OF_ALL = 4, 5
# Sizes considered for listing subsets; beyond, their number explodes.
LARGEST_SMALL_SET = 16
# Rounds in which each list is compared with one more central document, before
# what is still apart is compared pair by pair.
CENTRAL_ROUNDS = 1


def _least_overlap(a: int, b: int) -> int:
    """Runs that sets of ``a`` and ``b`` runs must share to link."""
    return -(-SHARED * (a + b) // (SHARED + OF_ALL))


def _run_sets(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct run hashes of each text, sorted, end to end, and their bounds.

    A text of fewer than five words is one run; one without words has none.
    """
    words = hash_words(texts, lower=True)
    counts = words.counts()
    runs, starts = words.runs(RUN_WORDS)
    owners = np.repeat(np.arange(len(counts)), counts)[starts]
    brief = np.flatnonzero((counts > 0) & (counts < RUN_WORDS))
    whole = [_whole(words.hashes[words.bounds[i] : words.bounds[i + 1]]) for i in brief]
    runs = np.concatenate([runs, np.array(whole, np.uint64)])
    owners = np.concatenate([owners, brief])
    order = np.lexsort((runs, owners))
    runs, owners = runs[order], owners[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (owners[1:] != owners[:-1])
    runs, owners = runs[new], owners[new]
    return runs, np.searchsorted(owners, np.arange(len(counts) + 1))


def _whole(hashes: np.ndarray) -> int:
    """One hash for a text of few words, apart from those of other lengths."""
    value = len(hashes)
    for h in hashes.tolist():
        value = (value * 0x9E3779B97F4A7C15 + h) % 2**64
    return value


def _shared_counts(starts: np.ndarray, owners: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many documents hold each run, told where there are two or more."""
    sizes = np.diff(np.append(starts, len(counts)))
    total = np.repeat(np.add.reduceat(counts.astype(np.int64), starts) if len(starts) else counts, sizes)
    return total > 1, total


def _text_keys(documents: DataFrame) -> DataFrame:
    """``doc_id`` and a 128-bit key of each text; rows without text left out."""
    return documents.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("key"), F.xxhash64(F.lit(1), "text").alias("more")
    )


def _profiles(documents: DataFrame, distinct: DataFrame) -> DataFrame:
    """For one document of each distinct text: the number of its runs, how many
    of them no other text has, the others, and the rarest of these.

    ``rarest`` are those among the first few of all its runs, rarest first, of
    which any match must hold one.
    """
    size = text_bytes(documents)
    groups = group_count(documents.sparkSession, size, exchange.GROUP_BYTES)
    buckets = group_count(documents.sparkSession, size, exchange.BUCKET_BYTES)
    texts = exchange.in_groups(documents, groups)
    chosen = distinct.select(F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("int").alias("group"), "doc_id")

    def pick(table: pa.Table, wanted: pa.Table) -> pa.Table:
        table = table.filter(pa.compute.is_in(table["doc_id"], wanted["doc_id"].combine_chunks()))
        ids = table["doc_id"].to_numpy()
        return table.take(np.unique(ids, return_index=True)[1])

    def post(table: pa.Table, wanted: pa.Table) -> pa.Table:
        runs, _ = _run_sets(pick(table, wanted)["text"])
        keys, counts = np.unique(runs, return_counts=True)
        group = table["group"][0].as_py() if len(table) else 0
        return exchange.send(group, keys, counts.astype(np.uint32), buckets, full=False)

    counted = exchange.answer(
        texts.groupBy("group").cogroup(chosen.groupBy("group")).applyInArrow(post, exchange.SENT),
        _shared_counts,
        np.uint32,
        np.uint32,
    )
    told = counted.withColumn("doc_id", F.lit(None).cast("bigint")).unionByName(
        chosen.withColumns({"keys": F.lit(None).cast("binary"), "numbers": F.lit(None).cast("binary")})
    )

    def profile(table: pa.Table, answered: pa.Table) -> pa.Table:
        is_count = answered["doc_id"].is_null()
        known, numbers = exchange.answers(answered.filter(is_count))
        table = pick(table, answered.filter(pa.compute.invert(is_count)))
        runs, bounds = _run_sets(table["text"])
        held_by = exchange.look_up(exchange.short(runs, buckets), known, numbers, 1)
        common, rarest, alone = [], [], []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            shared = held_by[a:b] > 1
            mine, counts = runs[a:b][shared], held_by[a:b][shared]
            size, single = b - a, int(b - a - shared.sum())
            # A match shares 4 in 5 of them at least, so one of the first of any order.
            first = size - -(-SHARED * size // OF_ALL) + 1
            order = np.lexsort((mine, counts))[: max(0, first - single)]
            alone.append(single)
            rarest.append(mine[order].view(np.int64))
            common.append(mine.view(np.int64) if len(order) else mine[:0].view(np.int64))
        longs = pa.list_(pa.int64())
        return pa.table({
            "doc_id": table["doc_id"],
            "size": pa.array(np.diff(bounds), pa.int64()),
            "alone": pa.array(alone, pa.int64()),
            "common": pa.array(common, longs),
            "rarest": pa.array(rarest, longs),
        })

    return texts.groupBy("group").cogroup(told.groupBy("group")).applyInArrow(
        profile, "doc_id bigint, size bigint, alone bigint, common array<bigint>, rarest array<bigint>"
    )


def _small_set_boundary(profiles: DataFrame) -> int:
    """The largest size up to which listing subsets costs less than reading the
    inverted lists of the rarest runs."""
    posted = profiles.select("size", F.explode("rarest").alias("token"))
    lists = posted.groupBy("token").agg(F.count(F.lit(1)).alias("length"))
    costs = {
        row["size"]: row["cost"]
        for row in posted.where(F.col("size") <= LARGEST_SMALL_SET)
        .join(lists, "token")
        .groupBy("size")
        .agg((F.sum("length")).alias("cost"))
        .collect()
    }
    sets = {
        row["size"]: row["count"]
        for row in profiles.where((F.col("size") <= LARGEST_SMALL_SET) & (F.size("rarest") > 0)).groupBy("size").count().collect()
    }
    boundary = 0
    for size in range(1, LARGEST_SMALL_SET + 1):
        subsets = sum(1 for length in _subset_sizes(size, size) for _ in combinations(range(size), length))
        if subsets * sets.get(size, 0) <= costs.get(size, 0):
            boundary = size
        elif sets.get(size, 0):
            break
    return boundary


def _subset_sizes(size: int, boundary: int) -> list[int]:
    """Overlaps with which a set of ``size`` runs links to sets up to ``boundary``."""
    partners = range(-(-SHARED * size // OF_ALL), min(boundary, size * OF_ALL // SHARED) + 1)
    return sorted({_least_overlap(size, other) for other in partners})


def _meeting_points(profiles: DataFrame, boundary: int) -> DataFrame:
    """``token, doc_id, size, alone, at``: documents that may link share a token.
    ``at`` says how many of a document's rarest runs come before this one; it is
    0 for subsets."""

    def subsets(batches):
        for batch in batches:
            found = {name: [] for name in ("token", "doc_id", "size", "alone")}
            for row in batch.to_pylist():
                for length in _subset_sizes(row["size"], boundary):
                    for subset in combinations(sorted(row["common"]), length):
                        found["token"].append(_whole(np.array(subset, np.int64).view(np.uint64)))
                        for name in ("doc_id", "size", "alone"):
                            found[name].append(row[name])
            found["token"] = np.array(found["token"], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_pydict(found)

    candidates = profiles.where(F.size("rarest") > 0)
    small = candidates.where(F.col("size") <= boundary).select("doc_id", "size", "alone", "common")
    # Small sets near the boundary also stand in the lists, for large sets to find.
    listed = candidates.where(F.col("size") * OF_ALL >= (boundary + 1) * SHARED)
    return (
        small.mapInArrow(subsets, "token bigint, doc_id bigint, size bigint, alone bigint")
        .withColumn("at", F.lit(0))
        .unionByName(listed.select(F.posexplode("rarest").alias("at", "token"), "doc_id", "size", "alone"))
    )


def _with_all_tokens(open_lists: DataFrame) -> DataFrame:
    """``open_lists`` with ``tokens``, all those of the document, in order."""
    in_order = F.array_sort(F.collect_list(F.struct("at", "token")))["token"]
    return open_lists.join(open_lists.groupBy("doc_id").agg(in_order.alias("tokens")), "doc_id")


def _first_meeting(a: str, b: str) -> Column:
    """Whether rows ``a`` and ``b`` meet here first, and still can link.

    What stands before the first common token of either is not in the other: a
    list that holds two documents of different groups is open.
    """
    first = F.get(F.array_intersect(f"{a}.tokens", f"{b}.tokens"), F.lit(0))
    left = F.least(*(F.col(f"{x}.size") - F.col(f"{x}.alone") - F.col(f"{x}.at") for x in (a, b)))
    enough = left * (SHARED + OF_ALL) >= (F.col(f"{a}.size") + F.col(f"{b}.size")) * SHARED
    return enough & (first == F.col(f"{a}.token"))


def _sizes_allow(a: str, b: str) -> Column:
    return (F.col(a) * OF_ALL >= F.col(b) * SHARED) & (F.col(b) * OF_ALL >= F.col(a) * SHARED)


def _verified(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of documents that link."""
    sets = profiles.where(F.size("rarest") > 0)
    x = sets.select(F.col("doc_id").alias("a"), F.col("size").alias("size_a"), F.col("common").alias("runs_a"))
    y = sets.select(F.col("doc_id").alias("b"), F.col("size").alias("size_b"), F.col("common").alias("runs_b"))
    overlap = F.size(F.array_intersect("runs_a", "runs_b"))
    return (
        pairs.join(x, "a")
        .join(y, "b")
        .where(overlap * OF_ALL >= (F.col("size_a") + F.col("size_b") - overlap) * SHARED)
        .select("a", "b")
    )


class _Store:
    """Tables written to the shared folder, so that later steps start from files."""

    def __init__(self, spark: SparkSession):
        self.spark, self.path, self.count = spark, new_run_dir(spark, "similar-documents"), 0

    def keep(self, table: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.path}/{self.count}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)


def connect(links: DataFrame, store: _Store) -> DataFrame:
    """``doc_id, group_id``: the smallest document that each linked one reaches.

    ``links`` has ``a`` and ``b``. Each round every document takes the smallest
    label among its neighbours and its own label's label, which halves the way.
    """
    both = store.keep(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = store.keep(both.groupBy(F.col("a").alias("doc_id")).agg(F.least(F.min("b"), F.first("a")).alias("group_id")))
    while True:
        near = both.join(labels, both["b"] == labels["doc_id"]).groupBy(F.col("a").alias("doc_id")).agg(F.min("group_id").alias("near"))
        lower = labels.join(near, "doc_id").select("doc_id", F.col("group_id").alias("old"), F.least("group_id", "near").alias("label"))
        over = lower.select(F.col("doc_id").alias("label"), F.col("label").alias("further"))
        stepped = store.keep(
            lower.join(over, "label", "left").select("doc_id", "old", F.least("label", "further").alias("group_id"))
        )
        labels = stepped.select("doc_id", "group_id")
        if stepped.where(F.col("old") != F.col("group_id")).isEmpty():
            return labels


def _groups(profiles: DataFrame, store: _Store) -> DataFrame:
    """``doc_id, group_id`` of the documents that link with another text."""
    meeting = _meeting_points(profiles, _small_set_boundary(profiles))
    several = meeting.groupBy("token").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("token")
    meeting = store.keep(meeting.join(several, "token"))
    links = groups = None
    for step in range(CENTRAL_ROUNDS + 1):
        if groups is None:
            open_lists = meeting.withColumn("group_id", F.col("doc_id"))
        else:
            labelled = meeting.join(groups, "doc_id", "left").withColumn("group_id", F.coalesce("group_id", "doc_id"))
            split = labelled.groupBy("token").agg(F.min("group_id").alias("low"), F.max("group_id").alias("high")).where("low < high")
            open_lists = store.keep(labelled.join(split.select("token"), "token"))
            if open_lists.isEmpty():
                break
        if step < CENTRAL_ROUNDS:
            # A document's share of runs that no other has tells how far out it is;
            # later rounds begin further on.
            rank = F.struct((F.col("alone") / F.col("size")).alias("outlying"), F.xxhash64(F.lit(step), "doc_id").alias("tie"), F.col("doc_id").alias("a"), F.col("size").alias("size_a"), F.col("group_id").alias("group_a"))
            fresh = open_lists if step == 0 else open_lists.join(centres, "doc_id", "left_anti")
            central = fresh.groupBy("token").agg(F.min(rank).alias("centre")).select("token", "centre.*")
            pairs = (
                open_lists.select("token", F.col("doc_id").alias("b"), F.col("size").alias("size_b"), F.col("group_id").alias("group_b"))
                .join(central, "token")
                .where(_sizes_allow("size_a", "size_b") & (F.col("group_a") != F.col("group_b")))
                .select("a", "b")
            )
            used = central.select(F.col("a").alias("doc_id")).distinct()
            centres = store.keep(used if step == 0 else centres.union(used))
        else:
            compared = _with_all_tokens(open_lists)
            x, y = compared.alias("x"), compared.alias("y")
            pairs = x.join(
                y,
                (F.col("x.token") == F.col("y.token"))
                & (F.col("x.group_id") < F.col("y.group_id"))
                & _sizes_allow("x.size", "y.size")
                & _first_meeting("x", "y"),
            ).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
        found = _verified(pairs.distinct(), profiles)
        links = store.keep(found if links is None else links.union(found))
        groups = connect(links, store)
    return groups


def group_similar(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents``.

    ``n_shingles`` counts a text's distinct runs of five words, A-Z read as a-z,
    and ``component_id`` is the smallest ``doc_id`` reachable by links. A text
    of fewer than five words is one run. One without words, or null, links with
    nothing. Rows without ``doc_id`` are left out; rows that share one share
    their group.
    """
    store = _Store(documents.sparkSession)
    keys = _text_keys(documents)
    texts = keys.groupBy("key", "more").agg(F.min("doc_id").alias("doc_id"))
    profiles = store.keep(_profiles(documents, texts))
    groups = _groups(profiles, store)
    of_texts = (
        texts.join(profiles.select("doc_id", "size"), "doc_id")
        .join(groups, "doc_id", "left")
        .select("key", "more", "size", F.coalesce("group_id", "doc_id").alias("group_id"))
    )
    all_ids = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("key"), F.xxhash64(F.lit(1), "text").alias("more"), F.col("text").isNull().alias("no_text"))
    size = F.when(F.col("no_text"), 0).otherwise(F.coalesce("size", F.lit(0)))
    return all_ids.join(of_texts, ["key", "more"], "left").select(
        "doc_id",
        size.cast("bigint").alias("n_shingles"),
        F.when(size > 0, F.col("group_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def similar_document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of nearly equal documents that each document belongs to."""
    return group_similar(read_documents(spark, tables))
