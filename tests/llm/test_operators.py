"""Corpus operators against plain computations over small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from fieldlake.llm import (
    fingerprints,
    language_id,
    license_scan,
    mixing,
    packing,
    passage_dedup,
    similar_documents,
    token_counts,
    vector_search,
)

WORD = re.compile("[^\x20\x09-\x0D]+")
COLUMNS = "doc_id bigint, text string, lang string, source string, size int, key int"


def words(rng, n):
    return [rng.choice("ab cd ef gh ij kl mn op qr st uv wx yz Ää ñu".split()) + str(rng.randint(0, 40)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, and odd rows."""
    rng = random.Random(5)
    base, passage = words(rng, 120), words(rng, 60)
    found = {0: None, 1: "", 2: " \n\t ", 3: "One", 4: "one", 5: "a b c d e", 6: " ".join(base), 7: " ".join(base)}
    for i in range(8, 14):
        changed = list(base)
        changed[rng.randrange(120)] = f"new{i}"
        found[i] = " ".join(changed)
    for i in range(14, 20):
        found[i] = " ".join([*words(rng, 45), *passage, *words(rng, 30)]) + "\n" + " ".join(base[:30])
    return found


@pytest.fixture(scope="module")
def documents(spark, texts):
    # The last two columns have names that operators also use for their own.
    rows = [(i, text, "en", f"s{i % 3}", 1, 2) for i, text in texts.items()]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def test_passages_match_brute_force(documents, nothing, texts):
    split = {i: WORD.findall(t or "") for i, t in texts.items()}
    first = {}
    for i, w in split.items():
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), i)
    for row in passage_dedup.remove_repeated_passages(documents).collect():
        w = split[row["doc_id"]]
        gone = {k + j for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < row["doc_id"] for j in range(50)}
        assert row["text"] == " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (row["n_words"], row["n_removed"]) == (len(w), len(gone))
    assert passage_dedup.remove_repeated_passages(nothing).count() == 0


def test_groups_match_brute_force(documents, nothing, texts):
    sets = {}
    for i, text in texts.items():
        w = WORD.findall((text or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = similar_documents.group_similar(documents).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    assert similar_documents.group_similar(nothing).count() == 0


def test_one_row_stays_of_a_repeated_document(spark, documents):
    once = corpus_pipeline.keep_one_of_similar(spark, documents, "").collect()
    twice = corpus_pipeline.keep_one_of_similar(spark, documents.union(documents.where("doc_id in (3, 6)")), "").collect()
    assert sorted(r["doc_id"] for r in twice) == sorted(r["doc_id"] for r in once)
    assert {3, 6} <= {r["doc_id"] for r in twice}


def test_fingerprints(spark, documents, texts):
    kept = {r["doc_id"]: r["f"] for r in documents.select("doc_id", fingerprints.winnow(F.col("text")).alias("f")).collect()}
    assert kept[6] == kept[7] and kept[0] == kept[1]
    hashes = {i: {x >> 32 for x in f} for i, f in kept.items()}
    # A shared passage longer than a window always leaves a common hash.
    assert all(hashes[14] & hashes[i] for i in range(15, 20))
    following = {r["doc_id"]: r["next_text"] for r in fingerprints.with_next_text(documents).where("not guest").collect()}
    assert following == {i: texts[(i + 1) % len(texts)] or "" for i in texts}


def kept_by_hand(text):
    """Positions and hashes that winnowing keeps, each gram hashed by itself."""
    k, w = fingerprints.GRAM_WORDS, fingerprints.WINDOW_GRAMS
    parts, hashes = WORD.findall(text or "") or [text or ""], []
    for i in range(max(1, len(parts) - k + 1)):
        h = 42
        for word in parts[i : i + k]:
            h = xxhash.xxh64_intdigest(word.encode(), h)
        hashes.append(h & 0x7FFFFFFF)
    windows = [range(i, min(i + w, len(hashes))) for i in range(max(1, len(hashes) - w + 1))]
    return {min((hashes[i], -i) for i in window) for window in windows}


def test_fingerprints_match_brute_force(spark, documents, texts, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in fingerprints.document_fingerprints(spark, str(tmp_path)).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        edited = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        own, changed, after = map(kept_by_hand, (text, edited, following))
        marks = {(int(x, 16) >> 32, (int(x, 16) & 0xFFFFFFFF) - 0xFFFFFFFF) for x in found[i]["fingerprint"].split(".")}
        assert marks == own
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        for column, other in (("near_edited", changed), ("near_next", after)):
            a, b = {h for h, _ in own}, {h for h, _ in other}
            assert found[i][column] == pytest.approx(len(a & b) / len(a | b))


def test_likeness_does_not_depend_on_the_number_of_words(spark):
    """A half-changed copy that is a little shorter or longer is as near as one of equal length."""
    rng = random.Random(8)
    pairs = []
    for n in (97, 99, 101, 103):
        for _ in range(50):
            text = words(rng, 102)
            pairs.append((n, " ".join(text), " ".join(text[:51] + words(rng, n - 51))))
    a, b = (fingerprints.hashes_of(fingerprints.winnow(F.col(c))) for c in "ab")
    near = spark.createDataFrame(pairs, "n int, a string, b string").groupBy("n").agg(F.avg(fingerprints.likeness(a, b)).alias("near")).collect()
    assert max(r["near"] for r in near) - min(r["near"] for r in near) < 0.05


def test_half_changed_texts_share_a_fingerprint(spark):
    rng = random.Random(3)
    short = [words(rng, 8) for _ in range(3)]
    # Made-up runs of characters, not sentences.
    chinese = "".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(300))
    pairs = [
        (0, " ".join(short[0] + short[1]), " ".join(short[0] + short[2])),
        (1, chinese, chinese[:150] + " ".join(words(rng, 150))),
    ]
    a, b = (fingerprints.hashes_of(fingerprints.winnow(F.col(c))) for c in "ab")
    found = spark.createDataFrame(pairs, "doc_id int, a string, b string").select(fingerprints.likeness(a, b), fingerprints.likeness(a, a))
    assert all(near > 0.1 and same == 1 for near, same in found.collect())


def test_token_counts_equal_the_unigram_tokenizer():
    from tokenizers import Tokenizer, models

    vocabulary = [("<unk>", -99.0), *((p, s) for p, s in token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))]
    tokenizer = Tokenizer(models.Unigram(vocabulary, 0, False))
    counter = token_counts.UnigramCounter(vocabulary[1:])
    for text in ("Hello world", "  two  spaces ", "Größe niño", "x" * 300, "the theatre thereof"):
        marked = "▁" + text.replace(" ", "▁")
        assert counter.count(text)[0] == len(tokenizer.encode(marked).ids)
    assert counter.count("") == (0, 0.0)
    assert counter.count("\U0001f9ff")[0] == 1 + len("\U0001f9ff".encode())


def test_encoder_gives_the_ids_of_the_vocabulary_file():
    from tokenizers import Tokenizer

    path = packing.vocabulary_file()
    tokenizer, encoder = Tokenizer.from_file(path), packing.byte_encoder(path)
    for text in ("", "It's  two\r\n\tlines ", "Größe\u00a0漢字 😀", "end<|endoftext|> <|endoftext|>of text", "x" * 3000):
        assert encoder.encode(text, allowed_special="all") == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_holds_every_token_once(documents, nothing, texts):
    from tokenizers import Tokenizer

    path = packing.vocabulary_file()
    tokenizer = Tokenizer.from_file(path)
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in texts.items()}
    rows = packing.pack_documents(documents, path, 128).collect()
    pieces, sequences = {}, {}
    for r in rows:
        part = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert zlib.crc32(part.tobytes()) == r["ids_crc32"] and r["doc_tokens"] == len(ids[r["doc_id"]])
        pieces.setdefault(r["doc_id"], []).append((r["start"], r["length"]))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for spans, ends in ((pieces, {i: len(x) for i, x in ids.items()}), (sequences, None)):
        for i, parts in spans.items():
            at = 0
            for start, length in sorted(parts):
                assert start == at
                at += length
            assert at == ends[i] if ends else at <= 128
    assert packing.pack_documents(nothing, path).count() == 0


def test_very_long_white_space_is_encoded():
    from tokenizers import Tokenizer

    path = packing.vocabulary_file()
    text = "a" + "\n" * 600_000 + " b" + " " * 600_000
    assert packing.id_encoder(path)(text).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_licenses():
    scan = license_scan._Scanner(license_scan.NAME_TEMPLATES, license_scan.NOTICE_TEMPLATES).scan
    assert scan("Licensed under the Apache License, Version 2.0.") == (8, 1, 3, 3, "apache", "apache,apache-2.0-notice", 1.0)
    assert scan("MIT License, mit-license") == (4, 2, 0, 2, "mit", "mit", 0.5)
    assert scan("licensed under the GNU General Public License, either version 3")[5] == "gpl"
    assert scan(None) == (0, 0, None, None, "", "", 0.0)


@pytest.mark.parametrize(
    ("text", "label"),
    [
        ("modify it under the terms of the GNU General Public License as published by the Free Software Foundation, "
         "either version 3 of the License, or (at your option) any later version.", "gpl-notice"),
        ("under the terms and conditions of the GNU General Public License, version 2, as published by", "gpl-notice"),
        ("under the terms of version 2 of the GNU General Public License", "gpl-notice"),
        ("under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
         "either version 2.1 of the License", "lgpl-notice"),
        ("GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\nCopyright (C) 1989, 1991 Free Software Foundation, Inc.", "gpl-text"),
        ("GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007\n\nCopyright (C) 2007 Free Software Foundation", "agpl-text"),
        ("The ASF licenses this file to You under the Apache License, Version 2.0", "apache-2.0-notice"),
        ("Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/\n\nTERMS AND CONDITIONS FOR USE, "
         "REPRODUCTION, AND DISTRIBUTION", "apache-2.0-text"),
        ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
         "that the following conditions are met:", "bsd-text"),
        ("governed by a BSD-style license that can be found in the LICENSE file", "bsd-notice"),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
         "granted, provided that the above copyright notice and this permission notice appear in all copies.", "isc-text"),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl-notice"),
        ("licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License", "cc-by-sa-notice"),
        ("This text is licensed under CC BY-SA 4.0.", "cc-by-sa-notice"),
        ("licensed under a Creative Commons CC BY-NC-ND 3.0 license", "cc-by-nc-nd-notice"),
        ("SPDX-License-Identifier: GPL-2.0-or-later", "gpl-notice"),
        ("SPDX-License-Identifier: MIT OR Apache-2.0", "apache-2.0-notice"),
    ],
)
def test_standard_license_headers(text, label):
    found = license_scan._Scanner(license_scan.NAME_TEMPLATES, license_scan.NOTICE_TEMPLATES).scan(text)
    assert label in found[5].split(",") and found[6] == 1.0


def test_mix_meets_its_targets(documents, nothing):
    cells = {("a", "x"): 60, ("a", "y"): 20, ("b", "x"): 5, ("b", "y"): 15}
    factors = mixing.rake(cells, [({"a": 0.5, "b": 0.5}, False), ({"x": 0.3, "y": 0.7}, False)])
    weights = {c: factors[c] * n for c, n in cells.items()}
    assert sum(w for c, w in weights.items() if c[0] == "a") == pytest.approx(50)
    assert sum(w for c, w in weights.items() if c[1] == "x") == pytest.approx(30)
    assert mixing.mix_documents(documents).count() == documents.count()
    assert mixing.mix_documents(nothing).count() == 0


def test_mix_keeps_languages_without_a_target(spark):
    langs = ["en"] * 50 + ["de"] * 20 + ["it"] * 20 + [None] * 10
    rows = [(i, "one two", lang, f"s{i % 5}", 1, 2) for i, lang in enumerate(langs)]
    found = mixing.mix_documents(spark.createDataFrame(rows, COLUMNS)).collect()
    chance = dict.fromkeys(langs, 0.0)
    for r in found:
        chance[r["lang"]] += r["probability"]
    total = sum(chance.values())
    assert min(r["probability"] for r in found) > 0
    assert chance["it"] / total == pytest.approx(0.2) and chance[None] / total == pytest.approx(0.1)
    assert chance["en"] / chance["de"] == pytest.approx(0.6 / 0.15)


@pytest.mark.parametrize(
    ("sizes", "largest"),
    [
        # Once "big" is held back, "next" would be above a quarter too.
        ({"big": 70, "next": 15, "c": 5, "d": 5, "e": 5}, 0.25),
        ({"big": 70, "next": 20, "c": 10}, 1 / 3),
        ({"big": 100}, 1),
    ],
)
def test_mix_holds_every_source_to_the_limit(spark, sizes, largest):
    sources = [source for source, n in sizes.items() for _ in range(n)]
    rows = [(i, "one two", "en", source, 1, 2) for i, source in enumerate(sources)]
    chance = dict.fromkeys(sizes, 0.0)
    for r in mixing.mix_documents(spark.createDataFrame(rows, COLUMNS)).collect():
        chance[r["source"]] += r["probability"]
    assert min(chance.values()) > 0
    assert max(chance.values()) / sum(chance.values()) == pytest.approx(largest)


def test_contradicting_targets_lose_no_cell():
    # All Italian is in "s0", whose limit is below the share that Italian has.
    cells = {("s0", "(other)"): 30, ("s0", "en"): 1, ("(other)", "en"): 69}
    factors = mixing.rake(cells, [({"s0": 0.25}, True), ({"en": 1.0}, False)])
    assert min(factors.values()) >= mixing.LEAST


def test_nearest_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(size=8).astype(np.float32) for i in range(120)}
    vectors[7] = vectors[3]
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(500, None), (550, [float("nan")] * 8), (600, [1.0, None])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    whole = {i: np.floor(256 * v.astype(float)).astype(int) for i, v in vectors.items()}
    expected = {
        (q, rank, i, s)
        for q in (0, 50, 100)
        for rank, (s, i) in enumerate(sorted(((int(whole[q] @ v), i) for i, v in whole.items() if i != q), key=lambda x: (-x[0], x[1]))[:5], 1)
    }
    assert {tuple(r) for r in vector_search.nearest(table, F.col("vec_id") % 50 == 0).collect()} == expected
    assert vector_search.nearest(table.limit(0), F.lit(True)).count() == 0
    empty = spark.createDataFrame([(i, []) for i in range(20)], table.schema)
    assert {r["score"] for r in vector_search.nearest(empty, F.col("vec_id") == 3).collect()} == {0}


def test_language_of_held_out_texts(spark, nothing):
    rng = random.Random(1)
    kinds = {"en": "the and of stone water ring".split(), "de": "der und von stein wasser ringe".split()}
    rows = [(i, " ".join(rng.choices(kinds[lang], k=12)), lang) for i in range(80) for lang in kinds]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.fit(table.where("doc_id < 60"))
    found = language_id.identify(table.where("doc_id >= 60"), model).collect()
    assert all(r["lang"] == r["lang_pred"] for r in found)
    odd = spark.createDataFrame([(1, None), (2, "123 !"), (3, "Stein"), (4, "5½ ②")], "doc_id bigint, text string")
    assert [r["lang_pred"] for r in language_id.identify(odd, model).orderBy("doc_id").collect()] == ["und", "und", "de", "und"]
    assert language_id.identify(odd, language_id.fit(nothing)).where("lang_pred = 'und'").count() == 4


@pytest.mark.parametrize("documents", [0, 10, 3_000, 10**6, 10**13])
def test_sample_for_languages_never_gets_empty(documents):
    chosen = language_id.hash_limit(documents, 3_000) / 2**62 * documents
    assert chosen == pytest.approx(min(documents, 3_000))
