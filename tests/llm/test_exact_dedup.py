"""Exact deduplication against plain grouping of small made-up texts."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from fieldlake.llm import exact_dedup
from fieldlake.session import new_run_dir

LONG = "word " * 400_000
# Nulls, empty texts, spaces that matter, a very long text, a repeated row and rows without id.
FIRST = [(1, None), (2, ""), (3, "a b"), (4, "a b "), (5, LONG), (9, "a b"), (9, "a b"), (None, "a b"), (None, "alone")]
LATER = [(6, LONG), (7, "a b"), (8, "A b"), (10, ""), (11, "c")]


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    keep = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    return sorted(((i, keep[t or ""], len(groups[t or ""])) for i, t in rows), key=str)


def write(spark, rows, path):
    # The last two columns have names that the operator also uses for its own.
    spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, text string, digest string, copies int").coalesce(2).write.mode("append").parquet(path)


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.char_length(text) % 2])
def test_arriving_files_match_plain_grouping(spark, digest):
    """Also where many different texts have the same digest."""
    table, memory = new_run_dir(spark, "documents"), new_run_dir(spark, "memory")
    for step, known in ((FIRST, FIRST), (LATER, FIRST + LATER)):
        write(spark, step, table)
        exact_dedup.remember(spark, table, memory, digest)
        exact_dedup.remember(spark, table, memory, digest)
        found = exact_dedup.decide(spark, table, memory, digest).collect()
        assert sorted(((r["doc_id"], r["keep_id"], r["group_size"]) for r in found), key=str) == expected(known)
        assert sum(r["kept"] for r in found) == len({t or "" for _, t in known})
        assert all(r["doc_id"] == r["keep_id"] for r in found if r["kept"])


def test_job_returns_digests_and_takes_an_empty_table(spark):
    for rows in ([], FIRST):
        tables = new_run_dir(spark, "tables")
        write(spark, rows, f"{tables}/documents.parquet")
        found = exact_dedup.documents_without_copies(spark, tables)
        assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
        assert sorted(r["text_sha256"] for r in found.collect()) == sorted(hashlib.sha256((t or "").encode()).hexdigest() for _, t in rows)
