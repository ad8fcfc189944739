"""Runs of repeated words against a brute-force search of small made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np

from fieldlake.llm import periodic_runs

WORD = re.compile("[^\x20\x09-\x0D]+")


def runs_of(words):
    """Every stretch, tried period by period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(24, 3 * period):
                found.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted((a, b - a, p) for (a, b), p in found.items())


def made_up(rng):
    """Words from a small vocabulary with repeated stretches, some nested, some broken."""
    words = [rng.choice("abc") for _ in range(rng.randint(0, 40))]
    for _ in range(rng.randint(0, 4)):
        part = [rng.choice("abcdef"[: rng.randint(1, 6)]) for _ in range(rng.randint(1, 12))]
        part = part * rng.randint(1, 12)
        part = part[: len(part) - rng.randint(0, 3)]
        if rng.random() < 0.3:
            part = (part + [rng.choice("xy")]) * rng.randint(2, 5)
        words += part + [rng.choice("abc") for _ in range(rng.randint(0, 5))]
    return words


def test_runs_match_brute_force():
    rng = random.Random(11)
    for _ in range(150):
        texts = [made_up(rng) for _ in range(rng.randint(1, 12))]
        texts += texts[:2]
        bounds = np.cumsum([0, *map(len, texts)])
        start, end, period = periodic_runs.find_runs(np.array([ord(w) for t in texts for w in t], np.int64), bounds)
        found = [(a, b - a, p) for a, b, p in zip(start.tolist(), end.tolist(), period.tolist())]
        assert found == [(a + int(at), n, p) for at, t in zip(bounds, texts) for a, n, p in runs_of(t)]


def test_symbols_derive_their_occurrences():
    words = np.array([ord(w) for w in "abcab" * 40 + "abd" * 30], np.int64)
    found = periodic_runs.compress(words, np.array([0, len(words)]))
    for symbol, at in zip(found.symbol, found.occurrences):
        size = found.end[symbol] - found.start[symbol]
        assert np.array_equal(words[at : at + size], words[found.start[symbol] : found.end[symbol]])
    assert (0, len(words)) in zip(found.start, found.end)


def test_texts_lose_repeated_periods(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "é b " * 30, "x " * 300_000, *(" ".join(made_up(rng)) for _ in range(30))]
    texts += texts[-3:]
    rows = [(i, t, "mine", 5) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, runs string, key int")
    found = {r["doc_id"]: r for r in periodic_runs.collapse_runs(documents).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = [(0, 300_000, 1)] if i == 4 else runs_of(words)
        gone = {k for a, n, p in runs for k in range(a + p, a + n)}
        row = found[i]
        assert (row["n_words"], [tuple(r) for r in row["runs"]], row["key"]) == (len(words), runs, 5)
        assert row["text"] == " ".join(w for k, w in enumerate(words) if k not in gone)
    told = {r["doc_id"]: r for r in periodic_runs.run_digests(documents).collect()}
    assert (told[0]["n_runs"], told[0]["start"], told[0]["exponent_milli"]) == (0, None, None)
    assert (told[4]["start"], told[4]["length"], told[4]["period"], told[4]["exponent_milli"]) == (0, 300_000, 1, 300_000_000)
    assert periodic_runs.collapse_runs(documents.limit(0)).count() == 0
    assert periodic_runs.run_digests(documents.limit(0)).count() == 0
