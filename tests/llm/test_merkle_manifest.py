"""The manifest's trees and proofs against plain hashing of small made-up documents."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from fieldlake.llm import merkle_manifest

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def hashed(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(leaves):
    """The root and each leaf's siblings."""
    proofs, nodes, below = [[] for _ in leaves], list(leaves), [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        for i, under in enumerate(below):
            for k in under:
                proofs[k] += nodes[i ^ 1 : (i ^ 1) + 1]
        nodes = [hashed(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        below = [sum(below[i : i + 2], []) for i in range(0, len(below), 2)]
    return nodes[0], proofs


def expected(rows):
    first = lambda v: (v is not None, v if v is not None else 0)
    languages = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    ordered = [sorted((r for r in rows if r[2] == lang), key=lambda r: (first(r[0]), leaf(r))) for lang in languages]
    trees = [tree([leaf(r) for r in own]) for own in ordered]
    root, above = tree([t[0] for t in trees])
    return sorted(
        (str(r[0]), leaf(r), sub, root, hashed(*proof, *top))
        for own, (sub, proofs), top in zip(ordered, trees, above) for r, proof in zip(own, proofs)
    )


def made_up(n, languages):
    rng = random.Random(n)
    rows = [(i, rng.choice(["a", None]), rng.choice(languages), rng.choice([None, i]), rng.choice(["", None, "é" * 9, "x" * 50])) for i in range(n)]
    return [*rows, *rows[:2], (None, None, None, None, None), (n, "a", "alone", 1, "b")] if n else rows


@pytest.mark.parametrize("n, languages, levels", [(0, ["en"], 10), (70, ["en", "de", "", None, "é"], 2), (1500, ["en"] * 9 + ["fr"], 10)])
def test_proofs_match_plain_hashing(spark, monkeypatch, n, languages, levels):
    """Also where blocks are so low that trees take several, and ancestors stand several times."""
    monkeypatch.setattr(merkle_manifest, "LEVELS", levels)
    rows = made_up(n, languages)
    # The last column has a name that the operator also uses for its own.
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, source string, lang string, n_chars bigint, text string, index int")
    digest = merkle_manifest.leaf_digest(*map(F.col, COLUMNS))
    changed = merkle_manifest.leaf_digest(*(F.col(c) + 1 if c == "n_chars" else F.col(c) for c in COLUMNS))
    manifest = merkle_manifest.build_manifest(documents, digest, {"same": digest, "changed": changed, "n_chars": F.col("n_chars")})
    found = merkle_manifest.verify(manifest, "same").withColumn("told", merkle_manifest.proof_digest()).collect()
    assert sorted((str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], r["told"]) for r in found) == (expected(rows) if rows else [])
    assert all(r["verified"] for r in found)
    for r in merkle_manifest.verify(manifest, "changed").collect():
        assert r["verified"] == (r["n_chars"] is None)
