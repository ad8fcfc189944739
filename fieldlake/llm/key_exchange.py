"""Finding keys that several groups of documents share, without a row per key.

Each group sends its distinct keys as packed arrays to the buckets that the keys
fall in. A bucket sees all groups' copies of a key, and answers every group with
the keys it needs to know of. Arrays are little-endian.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text in a group, and text whose keys fall in one bucket, in bytes.
GROUP_BYTES, BUCKET_BYTES = 4 << 20, 32 << 20

SENT = "bucket int, group int, keys binary, numbers binary"
ANSWERED = "group int, keys binary, numbers binary"


def in_groups(documents: DataFrame, groups: int) -> DataFrame:
    """``group, doc_id, text`` of the rows that have a ``doc_id``."""
    return documents.where(F.col("doc_id").isNotNull()).select(
        F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("int").alias("group"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        "text",
    )


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets by a key's upper half, so that sorted keys keep their order."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def short(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Keys as a bucket and 32 bits. As buckets hold a fixed amount, two keys of
    a bucket rarely look alike, however many keys there are in all."""
    return (bucket_of(keys, buckets) << np.uint64(32)) | (keys & np.uint64(0xFFFFFFFF))


def _pieces(cuts: list[int], end: int) -> list[tuple[int, int]]:
    """Starts and ends of the stretches that begin at ``cuts``."""
    return list(zip(cuts, [*cuts[1:], end], strict=True)) if cuts else []


def send(group: int, keys: np.ndarray, numbers: np.ndarray, buckets: int, full: bool) -> pa.Table:
    """A row for each bucket with the group's sorted distinct ``keys`` in it.

    Without ``full`` only 32 bits of each key travel.
    """
    at = bucket_of(keys, buckets).astype(np.int64)
    cuts = np.flatnonzero(np.diff(at, prepend=-1)).tolist()
    packed = keys if full else (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    pieces = _pieces(cuts, len(keys))
    return pa.table({
        "bucket": pa.array(at[cuts], pa.int32()),
        "group": pa.array([group] * len(cuts), pa.int32()),
        "keys": pa.array([packed[a:b].tobytes() for a, b in pieces], pa.binary()),
        "numbers": pa.array([numbers[a:b].tobytes() for a, b in pieces], pa.binary()),
    })


def unpack(column: pa.ChunkedArray, kind) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), kind) for x in column]


def joined(arrays: list[np.ndarray], kind) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *arrays])


def answer(sent: DataFrame, decide, key_type, number_type) -> DataFrame:
    """What each group needs to know about its keys.

    ``decide(starts, owners, numbers)`` gets a bucket's rows sorted by key: where
    each distinct key's rows start, their groups and numbers. It returns which
    rows to answer and a number for each row.
    """

    def reply(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        keys = unpack(table["keys"], key_type)
        sizes = [len(k) for k in keys]
        owners = np.repeat(np.array(table["group"].to_pylist(), np.int32), sizes)
        keys, numbers = joined(keys, key_type), joined(unpack(table["numbers"], number_type), number_type)
        order = np.argsort(keys, kind="stable")
        keys, owners, numbers = keys[order], owners[order], numbers[order]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        chosen, told = decide(starts, owners, numbers)
        keys, owners, told = keys[chosen].astype(np.uint64), owners[chosen], told[chosen]
        if np.dtype(key_type).itemsize == 4:
            keys |= np.uint64(bucket << 32)
        order = np.argsort(owners, kind="stable")
        keys, owners, told = keys[order], owners[order], told[order]
        cuts = np.flatnonzero(np.diff(owners, prepend=-1)).tolist()
        pieces = _pieces(cuts, len(keys))
        return pa.table({
            "group": pa.array(owners[cuts], pa.int32()),
            "keys": pa.array([keys[a:b].tobytes() for a, b in pieces], pa.binary()),
            "numbers": pa.array([told[a:b].astype(np.int64).tobytes() for a, b in pieces], pa.binary()),
        })

    return sent.groupBy("bucket").applyInArrow(reply, ANSWERED)


def answers(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A group's answered keys, sorted, and their numbers."""
    keys = joined(unpack(table["keys"], np.uint64), np.uint64)
    numbers = joined(unpack(table["numbers"], np.int64), np.int64)
    order = np.argsort(keys)
    return keys[order], numbers[order]


def look_up(keys: np.ndarray, known: np.ndarray, numbers: np.ndarray, missing: int) -> np.ndarray:
    """The number of each of ``keys`` among the sorted ``known``, else ``missing``."""
    if not len(known):
        return np.full(len(keys), missing, np.int64)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, numbers[at], missing)

