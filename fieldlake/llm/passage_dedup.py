"""Removal of long passages that an earlier document already holds.

Fixed-block anchors: every document's blocks of 25 words, end to end, are the
index, and every run of 25 words of any document probes it. A passage of 50
words holds a whole block of whichever document it stands in, so each repeat
has a hit. Around the hits, runs of 50 words are compared with each other, which
extends a hit to the whole repeated passage.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.llm import key_exchange as exchange
from fieldlake.llm.corpus import group_count, read_documents, text_bytes
from fieldlake.llm.word_hashes import Words, hash_words

PASSAGE_WORDS = 50

# What a group tells of a run of words: whether it is a block, and whether it
# stands at several places of the group.
_IS_BLOCK, _IS_REPEATED = 1, 2
_NEVER = np.iinfo(np.int64).max


def _blocks_and_probes(words: Words, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``block`` words, and what to tell of each."""
    runs, starts = words.runs(block)
    text_start = np.repeat(words.bounds[:-1], words.counts())[starts]
    keys, first, counts = np.unique(runs, return_index=True, return_counts=True)
    told = np.where(counts > 1, _IS_REPEATED, 0).astype(np.uint8)
    aligned = np.unique(runs[(starts - text_start) % block == 0])
    told[np.searchsorted(keys, aligned)] |= _IS_BLOCK
    return keys, told


def _hits(starts: np.ndarray, owners: np.ndarray, told: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of runs that are a block somewhere and stand at two places or more."""
    sizes = np.diff(np.append(starts, len(told)))
    any_of = np.bitwise_or.reduceat(told, starts) if len(starts) else told
    hit = (any_of & _IS_BLOCK > 0) & ((sizes > 1) | (any_of & _IS_REPEATED > 0))
    return np.repeat(hit, sizes), told


def _earliest(starts: np.ndarray, owners: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each passage the smallest document, told to groups that have a larger one."""
    sizes = np.diff(np.append(starts, len(documents)))
    least = np.repeat(np.minimum.reduceat(documents, starts) if len(starts) else documents, sizes)
    return least < documents, least


class _Passages:
    """Runs of ``length`` words around the hits of a group's documents."""

    def __init__(self, table: pa.Table, hits: np.ndarray, buckets: int, length: int):
        self.documents = table["doc_id"].to_numpy()
        self.words = hash_words(table["text"])
        block = length // 2
        runs, starts = self.words.runs(block)
        known = exchange.look_up(exchange.short(runs, buckets), hits, np.ones(len(hits), np.int64), 0)
        # Counts of hits up to each word tell whether a passage holds one.
        upto = np.zeros(len(self.words.hashes) + 1, np.int64)
        upto[starts + 1] = known
        upto = np.cumsum(upto)
        keys, starts = self.words.runs(length)
        held = upto[starts + length - block + 1] > upto[starts]
        self.keys, self.starts = keys[held], starts[held]
        self.owners = np.repeat(self.documents, self.words.counts())[self.starts]


def remove_repeated_passages(documents: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """``doc_id``, ``text``, ``n_words`` and ``n_removed`` of every document.

    A word goes if it lies in a run of ``passage_words`` words that also stands
    in a document with a smaller ``doc_id``, judged on the texts as given. The
    words left are joined by single spaces. A null text has no words; rows
    without ``doc_id`` are left out, and rows that share one don't count as
    earlier than each other. Runs are compared by 64-bit hash.
    """
    size = text_bytes(documents)
    groups = group_count(documents.sparkSession, size, exchange.GROUP_BYTES)
    buckets = group_count(documents.sparkSession, size, exchange.BUCKET_BYTES)
    texts = exchange.in_groups(documents, groups)
    block = passage_words // 2

    def probe(table: pa.Table) -> pa.Table:
        keys, told = _blocks_and_probes(hash_words(table["text"]), block)
        return exchange.send(table["group"][0].as_py(), keys, told, buckets, full=False)

    hits = exchange.answer(
        texts.groupBy("group").applyInArrow(probe, exchange.SENT), _hits, np.uint32, np.uint8
    )

    def extend(table: pa.Table, answered: pa.Table) -> pa.Table:
        found = _Passages(table, exchange.answers(answered)[0], buckets, passage_words)
        order = np.lexsort((found.owners, found.keys))
        keys, owners = found.keys[order], found.owners[order]
        first = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]]))
        group = table["group"][0].as_py() if len(table) else 0
        return exchange.send(group, keys[first], owners[first].astype(np.int64), buckets, full=True)

    earliest = exchange.answer(
        texts.groupBy("group").cogroup(hits.groupBy("group")).applyInArrow(extend, exchange.SENT),
        _earliest,
        np.uint64,
        np.int64,
    )
    # Both answers go to the last step: the hits say again which runs to hash.
    known = hits.withColumn("hit", F.lit(True)).unionByName(earliest.withColumn("hit", F.lit(False)))

    def remove(table: pa.Table, answered: pa.Table) -> pa.Table:
        of_hits = answered.filter(answered["hit"])
        others = answered.filter(pa.compute.invert(answered["hit"]))
        found = _Passages(table, exchange.answers(of_hits)[0], buckets, passage_words)
        keys, least = exchange.answers(others)
        elsewhere = exchange.look_up(found.keys, keys, least, _NEVER)
        distinct, at = np.unique(found.keys, return_inverse=True)
        here = np.full(len(distinct), _NEVER)
        np.minimum.at(here, at, found.owners)
        goes = found.starts[np.minimum(elsewhere, here[at]) < found.owners]
        change = np.zeros(len(found.words.hashes) + 1, np.int64)
        change[goes] += 1
        change[goes + passage_words] -= 1
        stays = np.cumsum(change)[:-1] == 0
        kept, removed = [], []
        for i, text in enumerate(table["text"]):
            mine = stays[found.words.bounds[i] : found.words.bounds[i + 1]]
            words = text.as_py().encode().split() if len(mine) else []
            kept.append(b" ".join(words if mine.all() else compress(words, mine)))
            removed.append(int(len(mine) - mine.sum()))
        return pa.table({
            "doc_id": table["doc_id"],
            "text": pa.array(kept, pa.binary()).cast(pa.string()),
            "n_words": pa.array(found.words.counts(), pa.int64()),
            "n_removed": pa.array(removed, pa.int64()),
        })

    return (
        texts.groupBy("group").cogroup(known.groupBy("group"))
        .applyInArrow(remove, "doc_id bigint, text string, n_words bigint, n_removed bigint")
    )


def documents_without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document once passages of 50 words that an earlier
    document holds are gone: word counts and the checksum of the kept text."""
    return remove_repeated_passages(read_documents(spark, tables)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256")
    )
