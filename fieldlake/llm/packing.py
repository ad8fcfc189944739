"""Packing of tokenized documents into training sequences of fixed capacity.

Multiway differencing after Karmarkar and Karp: every piece begins as a partial
partition over all windows, and the two partitions with the largest imbalance
are merged again and again, the fullest windows of one meeting the emptiest of
the other. The windows come out nearly equal; where one exceeds the capacity,
the pieces are dealt over one window more.
"""

from __future__ import annotations

import heapq
import math
import os
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from fieldlake.llm.corpus import read_documents

CAPACITY = 2048
END_OF_TEXT = 1
# Windows balanced together, and the share of their room left free for balancing.
WINDOWS = 64
SLACK = 0.004
# Pieces are halved while windows would be padded by more than this share.
MOST_PADDING = 0.01
SHORTEST_CUT = 128

# How this vocabulary's tokenizer splits a text before merging bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

PIECES = (
    "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, `offset` bigint"
)


class Piece(NamedTuple):
    document: object
    start: int
    ids: np.ndarray
    doc_tokens: int


def byte_encoder(tokenizer_file: str):
    """An encoder with the vocabulary of a byte-level BPE ``tokenizer.json``.

    A special token's string in a text becomes that token if
    ``allowed_special`` is "all". Merges follow the order of ids, as they do in
    files of this kind; the ids are those of the file.
    """
    import json

    import tiktoken

    with open(tokenizer_file, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {
        bytes(byte_of[c] for c in token): i
        for token, i in content["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def id_encoder(tokenizer_file: str) -> Callable[[str], np.ndarray]:
    """Token ids of any text, special tokens written in it included.

    :func:`byte_encoder` is fast, but refuses texts with some 100,000 white-space characters in a row.
    The vocabulary's own tokenizer, loaded when first needed, takes those.
    """
    fast, slow = byte_encoder(tokenizer_file), []

    def ids(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            if not slow:
                from tokenizers import Tokenizer

                slow.append(Tokenizer.from_file(tokenizer_file))
            return np.array(slow[0].encode(text, add_special_tokens=False).ids, "<u4")

    return ids


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Indexes of ``sizes`` dealt over ``windows`` with nearly equal sums."""
    partitions = []
    for i, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[0] = size
        partitions.append((-size, i, sums, [i] + [None] * (windows - 1)))
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, i, sums, held = heapq.heappop(partitions)
        _, _, other, more = partitions[0]
        total = sums + other[::-1]
        order = np.argsort(-total, kind="stable")
        both = [a if b is None else b if a is None else (a, b) for a, b in zip(held, reversed(more), strict=True)]
        total = total[order]
        merged = (int(total[-1] - total[0]), i, total, [both[k] for k in order.tolist()])
        heapq.heapreplace(partitions, merged)
    return [_flat(held) for held in partitions[0][3]] if partitions else []


def _flat(held) -> list[int]:
    """Indexes in nested pairs."""
    found, open_pairs = [], [held]
    while open_pairs:
        x = open_pairs.pop()
        if isinstance(x, tuple):
            open_pairs += x
        elif x is not None:
            found.append(x)
    return found


def pack(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Windows of at most ``capacity`` tokens that hold all ``pieces``.

    Pieces stay whole unless long ones leave too much padding; then they are
    cut in ever shorter parts.
    """
    total, longest = sum(len(p.ids) for p in pieces), capacity
    while True:
        parts = [
            Piece(p.document, p.start + i, p.ids[i : i + longest], p.doc_tokens)
            for p in pieces
            for i in range(0, len(p.ids), longest)
        ]
        sizes = [len(p.ids) for p in parts]
        fewest = math.ceil(total / capacity)
        windows, most = fewest, max(fewest + 1, math.ceil(total * (1 + MOST_PADDING) / capacity))
        while True:
            dealt = difference(sizes, windows)
            if max(sum(sizes[i] for i in window) for window in dealt) <= capacity:
                return [[parts[i] for i in window] for window in dealt if window]
            if windows >= most and longest > min(SHORTEST_CUT, capacity):
                break
            windows += 1
        longest = max(1, longest // 2)


class _Packer:
    """Sequences of one task's documents, in the order the windows fill."""

    def __init__(self, capacity: int, task: int):
        self.capacity, self.next_id = capacity, task << 40
        self.room = int(WINDOWS * capacity * (1 - SLACK))
        self.waiting: list[Piece] = []
        self.free = self.room
        self.rows: list[tuple] = []

    def add(self, document, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            self._emit([Piece(document, start, ids[start : start + self.capacity], len(ids))])
        start = whole
        while start < len(ids):
            part = ids[start : start + self.free]
            self.waiting.append(Piece(document, start, part, len(ids)))
            self.free -= len(part)
            start += len(part)
            if not self.free:
                self.flush()

    def flush(self) -> None:
        if self.waiting:
            for window in pack(self.waiting, self.capacity):
                self._emit(window)
        self.waiting, self.free = [], self.room

    def _emit(self, window: list[Piece]) -> None:
        offset = 0
        for p in window:
            self.rows.append(
                (p.document, p.start, len(p.ids), zlib.crc32(p.ids.tobytes()), p.doc_tokens, self.next_id, offset)
            )
            offset += len(p.ids)
        self.next_id += 1


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all ``documents`` with their places in sequences.

    A document is its text's ids and one end-of-text id, so an empty or null
    text still has one token. Each id lies in one piece; ``start`` counts the
    ids before the piece in its document, ``offset`` those before it in its
    sequence, and ``ids_crc32`` is the checksum of its ids as little-endian
    32-bit numbers. Each task packs the documents it reads; a row given twice
    is packed twice.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = id_encoder(tokenizer_file)
        packer = _Packer(capacity, TaskContext.get().partitionId())
        id_type = None

        def rows() -> pa.RecordBatch:
            columns = list(zip(*packer.rows, strict=True))
            packer.rows = []
            arrays = [pa.array(columns[0], id_type), *(pa.array(c, pa.int64()) for c in columns[1:])]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays(arrays, names=names)

        for batch in batches:
            id_type = batch.schema.field(0).type
            for document, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                packer.add(document, np.append(encode(text.as_py() or ""), END_OF_TEXT).astype("<u4"))
            if packer.rows:
                yield rows()
        packer.flush()
        if packer.rows:
            yield rows()

    return documents.select("doc_id", "text").mapInArrow(pack_task, f"doc_id {kind}, {PIECES}")


def vocabulary_file() -> str:
    """The 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, tables: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents in sequences of 2,048 tokens."""
    return pack_documents(read_documents(spark, tables), tokenizer_file or vocabulary_file())
