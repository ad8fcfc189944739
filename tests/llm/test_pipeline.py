"""Each stage of the corpus pipeline on small made-up rows, odd ones among them."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from fieldlake.session import new_run_dir

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(7)
    kinds = {"en": "the and of stone water ring house over".split(), "de": "der und von stein wasser ringe haus über".split()}
    rows = [(i, " ".join(rng.choices(kinds[lang], k=30)), lang) for i in range(60) for lang in kinds]
    rows = [(2 * i + (lang == "de"), text, lang, f"s{i % 3}", len(text)) for i, text, lang in rows]
    # A repeated row, a copy, a null, an empty text, one without letters, nulls in every column.
    rows += [rows[0], (500, *rows[1][1:]), (501, None, "en", "s1", None), (502, "", None, None, 0), (503, "12 ½", "en", "s1", 4)]
    return spark.createDataFrame([*rows, (None,) * 5], COLUMNS)


def ids(df):
    return sorted(r["doc_id"] if r["doc_id"] is not None else -1 for r in df.select("doc_id").collect())


def test_every_stage_takes_an_empty_table(spark, docs):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0, name


def test_documents_without_a_language_go(spark, docs):
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert ids(kept) == sorted([*range(120), 0, 500])


def test_repeated_lines_go_and_odd_rows_stay(spark, docs):
    kept = corpus_pipeline.remove_repeated_lines(spark, docs, "")
    assert kept.columns == docs.columns
    # The copy has no line left; a text that was empty before isn't touched.
    assert {*range(120), 501, 502, 503, -1} <= set(ids(kept)) and 500 not in ids(kept)


def test_one_of_similar_documents_stays(spark, docs):
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert kept.columns == docs.columns
    assert ids(kept) == sorted([-1, *range(120), 501, 502, 503])


def test_sampled_documents_are_whole_rows(spark, docs):
    kept = corpus_pipeline.sample_mix(spark, docs, "")
    assert kept.columns == docs.columns
    assert kept.count() > 0 and kept.exceptAll(docs).count() == 0


def test_stages_run_one_after_another(spark, docs):
    tables = new_run_dir(spark, "tables")
    docs.write.parquet(f"{tables}/documents.parquet")
    found = corpus_pipeline.run(spark, tables).collect()
    assert found and {r["doc_id"] for r in found} <= set(range(120))
