"""Passages in which the same words come round again and again.

A run is a stretch of words that repeats with some period and can't be extended.
Its words after the first period carry nothing new. Runs are found on a grammar:
Re-Pair replaces pairs of neighbouring words that occur again by a new symbol, then
pairs of symbols, until each document is one symbol. Every run crosses the boundary
between the two halves of some symbol, so each symbol is searched once, at that
boundary, however often it occurs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A run has at least so many words, and at least so many periods.
SHORTEST, PERIODS = 24, 3
# Documents are compressed together up to so many words; a longer one by itself.
WORDS_AT_ONCE = 1 << 20

FOUND = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

# A run's longer side of a boundary holds at least so many words beyond a period.
_ANCHOR = 4
_PRIME = 2**31 - 1


class Symbols(NamedTuple):
    """Distinct symbols by the place of their first occurrence: where it starts,
    where its second half starts, and where it ends. ``occurrences`` are the starts
    of all of them, and ``symbol`` says whose they are."""

    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray
    symbol: np.ndarray
    occurrences: np.ndarray


def _pairs_to_replace(sequence: np.ndarray, live: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and numbers of the pairs that one round of Re-Pair replaces.

    More frequent pairs come first: of two that overlap, the less frequent
    waits for a later round. ``live`` marks pairs that may occur again, and loses
    those that don't.
    """
    at = np.flatnonzero(live)
    keys = sequence[at] * (sequence.max(initial=0) + 1) + sequence[at + 1]
    _, pair, counts = np.unique(keys, return_inverse=True, return_counts=True)
    again = counts[pair] > 1
    live[at[~again]] = False
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(1, len(counts) + 1)
    ranks = np.zeros(len(sequence) + 2, np.int64)
    ranks[at[again] + 1] = rank[pair[again]]
    before, here, after = ranks[:-2], ranks[1:-1], ranks[2:]
    # In a word's own repetition every second pair is taken.
    places = np.arange(len(sequence))
    first = np.maximum.accumulate(np.where(here == before, 0, places))
    chosen = np.flatnonzero((here > 0) & (here >= before) & (here >= after) & ((places - first) % 2 == 0))
    times = np.bincount(here[chosen], minlength=1)
    chosen = chosen[times[here[chosen]] > 1]
    return chosen, here[chosen]


def compress(words: np.ndarray, bounds: np.ndarray) -> Symbols:
    """The symbols of at least ``SHORTEST`` words that derive the documents.

    ``words`` are the word ids of all documents, which start at ``bounds`` (the last one is the end).
    """
    sequence, place = words.astype(np.int64), np.arange(len(words) + 1)
    last = np.zeros(len(words), bool)
    last[bounds[1:][np.diff(bounds) > 0] - 1] = True
    live, fresh = ~last, int(words.max(initial=0)) + 1
    found: list[tuple[np.ndarray, ...]] = []
    total, repeats = 0, True
    while not last.all():
        if repeats:
            at, pair = _pairs_to_replace(sequence, live)
            repeats = len(at) > 0
            if not repeats:
                continue
        else:
            # Nothing occurs again: neighbours are paired up to the whole document.
            index = np.arange(len(last))
            first = np.maximum.accumulate(np.where(np.concatenate([[True], last[:-1]]), index, 0))
            at = np.flatnonzero(~last & ((index - first) % 2 == 0))
            pair = np.arange(len(at))
        _, one, symbol = np.unique(pair, return_index=True, return_inverse=True)
        start, middle, end = place[at], place[at + 1], place[at + 2]
        long = (end - start)[one] >= SHORTEST
        number = np.cumsum(long) - 1 + total
        kept = long[symbol]
        found.append((start[one][long], middle[one][long], end[one][long], number[symbol][kept], start[kept]))
        total += int(long.sum())
        sequence[at] = fresh + symbol
        fresh += len(one)
        last[at] = last[at + 1]
        live[at] = ~last[at]
        before = at[at > 0] - 1
        live[before] = ~last[before]
        stays = np.ones(len(sequence), bool)
        stays[at + 1] = False
        sequence, last, live, place = sequence[stays], last[stays], live[stays], place[np.append(stays, True)]
    parts = zip(*found, strict=True) if found else [[np.zeros(0, np.int64)]] * 5
    return Symbols(*(np.concatenate(part) for part in parts))


class _Stretches:
    """Compares stretches of ``words`` by sums modulo a prime, in two independent ways."""

    def __init__(self, words: np.ndarray, seed: int):
        random = np.random.default_rng(seed)
        self.powers, self.sums = [], []
        for _ in range(2):
            power = _powers(int(random.integers(2**20, _PRIME)), len(words) + 1)
            value = random.integers(1, _PRIME, int(words.max(initial=0)) + 1)[words]
            self.powers.append(power)
            self.sums.append(np.concatenate([[0], np.cumsum(value * power[:-1] % _PRIME)]))

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the words from ``a`` on equal those from ``b`` on, which is later."""
        same = np.ones(len(a), bool)
        for power, sums in zip(self.powers, self.sums, strict=True):
            x, y = (sums[a + length] - sums[a]) % _PRIME, (sums[b + length] - sums[b]) % _PRIME
            same &= x * power[b - a] % _PRIME == y
        return same

    def shared(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words, ``most`` at most, are equal from ``a`` and ``b`` on, or before them."""
        low, high = np.zeros(len(a), np.int64), most.copy()
        while (low < high).any():
            tried = (low + high + 1) // 2
            shift = tried if back else 0
            same = self.equal(a - shift, b - shift, tried)
            low, high = np.where(same, tried, low), np.where(same, high, tried - 1)
        return low


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < n:
        powers = np.concatenate([powers, powers * pow(base, len(powers), _PRIME) % _PRIME])
    return powers[:n]


def _crossing(words: np.ndarray, symbols: Symbols, seed: int) -> tuple[np.ndarray, ...]:
    """``symbol, start, end, period`` of the runs that cross a symbol's middle.

    One side of the middle holds half of the run, so there the words next to the
    middle stand once more a period further away.
    """
    value = np.random.default_rng(seed).integers(0, 2**63, int(words.max(initial=0)) + 1, np.uint64)[words]
    grams = np.zeros(len(words), np.uint64)
    for i in range(_ANCHOR):
        grams[: len(words) - i] += value[i:] * np.uint64(0x9E3779B97F4A7C15 + 2 * i * i)
    stretches, found = _Stretches(words, seed), []
    for right in (True, False):
        side = symbols.end - symbols.middle if right else symbols.middle - symbols.start
        periods = np.maximum(0, np.minimum(side * 2 // PERIODS, side - _ANCHOR))
        for some in _in_parts(periods):
            symbol = np.repeat(some, periods[some])
            ends = np.cumsum(periods[some])
            period = np.arange(1, len(symbol) + 1) - np.repeat(ends - periods[some], periods[some])
            anchor = symbols.middle[symbol] - (0 if right else _ANCHOR)
            again = grams[anchor] == grams[anchor + period if right else anchor - period]
            symbol, period = symbol[again], period[again]
            a = symbols.middle[symbol] - (0 if right else period)
            start = a - stretches.shared(a, a + period, a - symbols.start[symbol], back=True)
            end = a + period + stretches.shared(a, a + period, symbols.end[symbol] - a - period, back=False)
            run = end - start >= np.maximum(SHORTEST, PERIODS * period)
            found.append((symbol[run], start[run], end[run], period[run]))
    if not found:
        return (np.zeros(0, np.int64),) * 4
    symbol, start, end, period = (np.concatenate(part) for part in zip(*found, strict=True))
    once = _smallest_periods(period, start, end, symbol)
    return symbol[once], start[once], end[once], period[once]


def _smallest_periods(period: np.ndarray, *stretch: np.ndarray) -> np.ndarray:
    """Indexes of distinct stretches with their smallest period; they repeat with its multiples, too."""
    order = np.lexsort((period, *stretch))
    new = np.zeros(max(0, len(order) - 1), bool)
    for part in stretch:
        new |= np.diff(part[order]) != 0
    return order[np.concatenate([[True], new])[: len(order)]]


def _in_parts(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Indexes of ``sizes`` above 0, in parts whose sizes sum up to a fixed bound or that are alone."""
    some = np.flatnonzero(sizes)
    if len(some):
        part = np.cumsum(sizes[some]) // WORDS_AT_ONCE
        yield from np.split(some, np.flatnonzero(np.diff(part)) + 1)


def find_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and smallest periods of all runs in documents that lie end to end."""
    symbols = compress(words, bounds)
    for seed in count():
        symbol, start, end, period = _crossing(words, symbols, seed)
        if all(np.array_equal(words[a : b - p], words[a + p : b]) for a, b, p in zip(start, end, period, strict=True)):
            break
    # To every place where a symbol stands.
    order = np.argsort(symbols.symbol, kind="stable")
    first, after = (np.searchsorted(symbols.symbol[order], symbol, side) for side in ("left", "right"))
    times = after - first
    offset = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    moved = symbols.occurrences[order][np.repeat(first, times) + offset] - np.repeat(symbols.start[symbol], times)
    start, end, period = np.repeat(start, times) + moved, np.repeat(end, times) + moved, np.repeat(period, times)
    # A symbol's end may cut a run short that a larger symbol holds whole.
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = np.maximum.accumulate(end + period * (len(words) + 1)) if len(end) else end
    whole = np.concatenate([[True], (end + period * (len(words) + 1))[1:] > reach[:-1]])[: len(end)]
    start, end, period = start[whole], end[whole], period[whole]
    once = _smallest_periods(period, start, end)
    once = once[np.lexsort((period[once], start[once]))]
    return start[once], end[once], period[once]


def _results(texts: list[list[bytes]]) -> tuple[pa.Array, ...]:
    """Word counts, runs and texts without repeated periods of split documents."""
    number = defaultdict(count().__next__)
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    words = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.int64, bounds[-1])
    start, end, period = find_runs(words, bounds)
    document = np.searchsorted(bounds, start, "right") - 1
    runs = pa.StructArray.from_arrays([pa.array(start - bounds[document]), pa.array(end - start), pa.array(period)], ["start", "length", "period"])
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    keeps = np.cumsum(change)[:-1] == 0
    for i in np.unique(document):
        texts[i] = [w for w, k in zip(texts[i], keeps[bounds[i] : bounds[i + 1]].tolist(), strict=True) if k]
    offsets = np.searchsorted(document, np.arange(len(texts) + 1))
    return (
        pa.array(np.diff(bounds)),
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs).cast(_RUNS),
        pa.array([b" ".join(t) for t in texts], pa.binary()).cast(pa.string()),
    )


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``documents`` with each run cut to its first period.

    Adds ``n_words`` and ``runs`` (start, length and smallest period in words, by start, then
    period) and replaces ``text`` by the words that stay, joined by one space. Words are what
    ASCII white space separates. A null text has no words and becomes empty. Other
    columns stay, but for those with the names of the added ones.
    """
    others = [F.col(c) for c in documents.columns if c not in ("text", "n_words", "runs")]
    schema = documents.select(*others).schema

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, first, size = [], 0, 0
            for i, text in enumerate(batch["text"]):
                # Splitting bytes parts them at ASCII white space only.
                texts.append((text.as_py() or "").encode().split())
                size += len(texts[-1])
                if size >= WORDS_AT_ONCE or i + 1 == batch.num_rows:
                    rest = batch.slice(first, len(texts)).drop_columns(["text"])
                    yield pa.RecordBatch.from_arrays([*rest.columns, *_results(texts)], [*rest.schema.names, "n_words", "runs", "text"])
                    texts, first, size = [], i + 1, 0

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    return documents.select(*others, "text").mapInArrow(found, ", ".join(x for x in (names, FOUND) if x))


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with the most periods, and digests
    of all runs and of the text without repeated periods.

    Of runs with equally many periods the first is told, then that of the smaller period.
    """
    runs = F.col("runs")
    # Fractions are compared without rounding.
    most = F.array_sort(
        runs,
        lambda a, b: F.when(a["length"] * b["period"] > b["length"] * a["period"], -1)
        .when(a["length"] * b["period"] < b["length"] * a["period"], 1)
        .when(a["start"] != b["start"], F.when(a["start"] < b["start"], -1).otherwise(1))
        .when(a["period"] != b["period"], F.when(a["period"] < b["period"], -1).otherwise(1))
        .otherwise(0),
    )
    lines = F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size(runs) > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    best = F.get(most, F.lit(0))
    return (
        collapse_runs(documents.select("doc_id", "text"))
        .withColumn("best", best)
        .select(
            "doc_id",
            F.size(runs).cast("bigint").alias("n_runs"),
            "best.*",
            F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
            F.sha2(listed, 256).alias("runs_sha256"),
            F.sha2("text", 256).alias("collapsed_sha256"),
        )
    )
