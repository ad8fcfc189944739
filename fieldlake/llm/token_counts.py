"""Token counts under a unigram vocabulary, without building the tokens.

The best segmentation of a text has the highest sum of piece scores. An
Aho-Corasick automaton lists the pieces that end at each character, and the
best score and its number of pieces are carried along. Of equal scores the one
whose last piece is longest wins, as in the unigram tokenizers in use.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fieldlake.llm.corpus import read_documents

# Distinct words whose counts a worker remembers.
REMEMBERED_WORDS = 300_000
# An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0

SPACE = "▁"
_WORD_WITH_SPACES = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def read_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces of a sentencepiece file with log probabilities by Zipf's law.

    The file ranks its pieces, most useful first; a piece of rank r gets
    -ln(r + 1), in steps of 1/1024 so that sums are exact in any order.
    Control, unknown and byte pieces are left out: no text holds them.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    text_pieces = [
        i
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    ranked = sorted(text_pieces, key=lambda i: (-model.get_score(i), i))
    return [(model.id_to_piece(i), -round(math.log(r + 1) * 1024) / 1024) for r, i in enumerate(ranked, 1)]


class UnigramCounter(dict):
    """Best score and number of pieces of a text or word.

    Where no piece runs over the start of a new word, words are scored apart
    and remembered; otherwise the whole text is one word.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        import ahocorasick

        super().__init__()
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.characters = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.by_word = all(SPACE not in piece.lstrip(SPACE) for piece, _ in vocabulary)

    def __missing__(self, word: str) -> tuple[int, float]:
        best, count = [0.0], [0]

        def unknown_until(end: int) -> None:
            """Ends that no piece reaches are reached by an unknown character,
            which counts as its UTF-8 bytes."""
            while len(best) <= end:
                character = word[len(best) - 1]
                best.append(best[-1] + self.unknown)
                count.append(count[-1] + len(character.encode("utf-8", "surrogatepass")))

        for at, (length, score) in self.pieces.iter(word):
            end, start = at + 1, at + 1 - length
            if len(best) <= end:
                unknown_until(at)
                best.append(-math.inf)
                count.append(0)
                if word[at] not in self.characters:
                    reserve = best[at] + self.unknown, count[at] + len(word[at].encode("utf-8", "surrogatepass"))
                else:
                    reserve = -math.inf, 0
            # Longer pieces come first, so an equal score doesn't displace them.
            if best[start] + score > best[end]:
                best[end], count[end] = best[start] + score, count[start] + 1
            if reserve[0] > best[end]:
                best[end], count[end] = reserve
        unknown_until(len(word))
        found = self[word] = count[-1], best[-1]
        return found

    def count(self, text: str) -> tuple[int, float]:
        if not text:
            return 0, 0.0
        text = SPACE + text.replace(" ", SPACE)
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        if not self.by_word:
            found = self[text]
            self.clear()
            return found
        total, score = 0, 0.0
        for word in _WORD_WITH_SPACES.findall(text):
            pieces, of_word = self[word]
            total += pieces
            score += of_word
        return total, score


def count_tokens(documents: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the log probability of each text's best
    segmentation, one row per row of ``documents``. A null or empty text has no
    token. A space is put before each text, as the vocabulary expects."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = UnigramCounter(shared.value)
        for batch in batches:
            found = [counter.count(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.float64())],
                names=["doc_id", "n_tokens", "log_probability"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_tokens bigint, log_probability double"
    )


def document_token_counts(spark: SparkSession, tables: str, model_file: str | None = None) -> DataFrame:
    """Tokens of every document. ``model_file`` defaults to the 32k piece
    vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_documents(spark, tables), read_vocabulary(path))
