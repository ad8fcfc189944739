"""Language identification by words, backing off to character n-grams.

A known word adds its log frequency in each language. A word never seen in
training is scored by the mean of its longest n-grams that training has seen,
n-grams being tried from long to short. The language with the highest mean
over a text's words wins.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.llm.corpus import read_documents

UNDETERMINED = "und"
LONGEST_GRAM = 5
# Words of a text looked up at once, and word scores a worker remembers.
WORDS_AT_ONCE = 50_000
REMEMBERED_WORDS = 200_000

_LETTERS = re.compile(r"[^\W\d_]+")
# Hashes of ids lie below this.
_HASHES = 2**62
_PREDICTION = "lang_pred string, score double"


def hash_limit(documents: int, wanted: int) -> int:
    """The limit below which the id hashes of about ``wanted`` of so many documents lie."""
    return _HASHES * min(wanted, documents) // max(documents, 1)


def fit(labelled: DataFrame, max_documents: int = 3_000, min_count: int = 3) -> dict:
    """Per-language log frequencies of words and n-grams.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows lacking a text or
    a language are left out. About ``max_documents`` of them, chosen by a hash
    of ``doc_id``, are counted whole, which bounds the model. Words and
    n-grams seen fewer than ``min_count`` times are left to shorter n-grams.
    """
    known = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    limit = hash_limit(known.count(), max_documents)
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(_HASHES)) < F.lit(limit))
    counts = (
        sample.select("lang", "text")
        .mapInArrow(_count_grams, "lang string, whole boolean, gram string, n bigint")
        .groupBy("whole", "lang", "gram")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= min_count)
    )
    return _log_frequencies(counts.toPandas())


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words, and their n-grams between two spaces, of a batch by language."""
    for batch in batches:
        words: dict[str, Counter] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            words.setdefault(lang, Counter()).update(_LETTERS.findall(text.as_py().lower()))
        for lang, counted in words.items():
            grams = Counter()
            for word, n in counted.items():
                padded = f" {word} "
                for size in range(1, LONGEST_GRAM + 1):
                    for i in range(len(padded) - size + 1):
                        grams[padded[i : i + size]] += n
            for whole, found in ((True, counted), (False, grams)):
                yield pa.RecordBatch.from_pydict({
                    "lang": [lang] * len(found),
                    "whole": [whole] * len(found),
                    "gram": list(found),
                    "n": list(found.values()),
                })


def _log_frequencies(counts) -> dict:
    """Languages, and the log frequencies by language of words and of n-grams:
    a row of a table for each.

    A gram that a language lacks counts there as a tenth of an occurrence.
    """
    languages = sorted(counts["lang"].unique())
    nothing = np.zeros((0, len(languages)), np.float32)
    model = {"languages": languages, "words": ({}, nothing), "grams": ({}, nothing)}
    for whole, rows in counts.groupby("whole"):
        wide = rows.pivot(index="gram", columns="lang", values="n").reindex(columns=languages).fillna(0.1)
        logs = np.log(wide.to_numpy() / rows.groupby("lang")["n"].sum().reindex(languages).to_numpy())
        model["words" if whole else "grams"] = (
            {gram: row for row, gram in enumerate(wide.index)}, logs.astype(np.float32)
        )
    return model


class _Scorer(dict):
    """Row of ``table`` with a word's log frequencies, made when first asked."""

    def __init__(self, model: dict):
        super().__init__()
        self.languages = model["languages"]
        self.words, self.word_logs = model["words"]
        self.grams, self.gram_logs = model["grams"]
        self.table = np.zeros((REMEMBERED_WORDS + WORDS_AT_ONCE, len(self.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        known = self.words.get(word)
        self.table[row] = self._backed_off(f" {word} ") if known is None else self.word_logs[known]
        return row

    def _backed_off(self, padded: str) -> np.ndarray | float:
        for n in range(min(LONGEST_GRAM, len(padded)), 0, -1):
            seen = [
                self.grams[gram]
                for i in range(len(padded) - n + 1)
                if (gram := padded[i : i + n]) in self.grams
            ]
            if seen:
                return self.gram_logs[seen].mean(axis=0)
        return 0.0

    def predict(self, text: str | None) -> tuple[str, float]:
        words = _LETTERS.findall(text.lower()) if text else []
        # Signs such as "½" or "②" are found, too, but aren't letters.
        if not self.languages or not any(c.isalpha() for word in words for c in word):
            return UNDETERMINED, 0.0
        total = np.zeros(len(self.languages))
        for i in range(0, len(words), WORDS_AT_ONCE):
            if len(self) > REMEMBERED_WORDS:
                self.clear()
            some = words[i : i + WORDS_AT_ONCE]
            rows = np.fromiter(map(self.__getitem__, some), np.int64, len(some))
            total += self.table[rows].sum(axis=0, dtype=np.float64)
        mean = total / len(words)
        best = int(mean.argmax())
        return self.languages[best], float(1 / np.exp(mean - mean[best]).sum())


def identify(documents: DataFrame, model: dict) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (0 to 1) from ``text`` alone.

    Columns of these names are replaced. A text that is null or has no letter
    gets ``und`` and 0; so does every text when the model has seen no language.
    """
    kept = documents.drop("lang_pred", "score")
    shared = documents.sparkSession.sparkContext.broadcast(model)
    names = kept.columns
    position = names.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(shared.value)
        for batch in batches:
            found = [scorer.predict(text.as_py()) for text in batch.column(position)]
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*names, "lang_pred", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(predict, f"{schema}, {_PREDICTION}")


def held_out(doc_id: str) -> Column:
    """One document in five, by the checksum of its id, kept from training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document, and whether the document was
    held out of training. Only ``text`` enters a prediction."""
    documents = read_documents(spark, tables).select("doc_id", "text", "lang")
    model = fit(documents.where(~held_out("doc_id")))
    return identify(documents.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "lang_pred", "score"
    )
