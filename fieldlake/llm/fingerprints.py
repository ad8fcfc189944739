"""Document fingerprints by winnowing, in SQL functions alone.

Every run of K words is hashed, and of each W neighbouring hashes the smallest
is kept, the rightmost of equal ones, with its position. Two texts that share
K + W - 1 consecutive words therefore share a kept hash. Characters of scripts
written without spaces count as words. Texts of every length are treated alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlake.llm.corpus import read_documents

# Small enough that a text of twelve words still matches a copy whose second half is new.
GRAM_WORDS = 3
WINDOW_GRAMS = 4
# Thai, Lao, Burmese, Khmer, kana and Han as ranges: looking up each character's script is slow.
UNSPACED = (
    r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3005-\u3007\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF"
    r"\uF900-\uFAFF\x{20000}-\x{3FFFF}]"
)

# A kept hash and its place in one number: 32 bits each, the place counted
# backwards so that the smallest number is the rightmost of equal hashes.
PLACE_BITS = 32
LAST_PLACE = 2**PLACE_BITS - 1


def winnow(text: Column, k: int = GRAM_WORDS, w: int = WINDOW_GRAMS) -> Column:
    """Kept hashes of a text with their places, one number each.

    A text of fewer than ``k`` words is one gram, and one without words is a
    single word. A null text counts as an empty one.
    """
    whole = F.coalesce(text, F.lit(""))
    spaced = F.when(whole.rlike(UNSPACED), F.regexp_replace(whole, f"({UNSPACED})", " $1 ")).otherwise(whole)
    words = F.filter(F.split(spaced, r"[ \t\n\x0B\f\r]"), lambda word: word != "")
    words = _with(words, lambda words: F.when(F.size(words) > 0, words).otherwise(F.array(whole)))

    def grams(words: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(words) - k, F.lit(0))),
            lambda i: F.shiftleft(
                F.xxhash64(*(F.get(words, i + j) for j in range(k))).bitwiseAND(F.lit(0x7FFFFFFF)), PLACE_BITS
            ).bitwiseOR(F.lit(LAST_PLACE) - i),
        )

    def minima(numbers: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(numbers) - (w - 1), F.lit(1))),
            lambda i: F.array_min(F.slice(numbers, i, F.lit(w))),
        )

    return F.array_distinct(_with(_with(words, grams), minima))


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def hashes_of(winnowed: Column) -> Column:
    """The distinct hashes of a winnowed text, without places."""
    return F.array_distinct(F.transform(winnowed, lambda x: F.shiftright(x, PLACE_BITS)))


def likeness(a: Column, b: Column) -> Column:
    """Share of two texts' distinct hashes that both have, 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def as_text(winnowed: Column) -> Column:
    """A fingerprint as text: each kept hash and its place, in hexadecimal."""
    return F.concat_ws(".", F.transform(winnowed, lambda x: F.lower(F.hex(x))))


def with_next_text(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``next_text``: that of the next higher ``doc_id``,
    or of the lowest one after the last. Rows without ``doc_id`` are left out;
    rows that share one follow each other by text.

    Ids are cut into ranges of about equal size, each sorted by itself. The
    first row of a range also stands, as a guest, at the end of the range before.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.col("doc_id").isNotNull())
    ranges = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = documents.agg(
        F.min("doc_id"), F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], F.lit(100 * ranges))
    ).first()
    starts = sorted({cuts[0], *(cuts[1] or [])} - {None})
    known = F.array(*(F.lit(start) for start in starts)) if starts else F.array(F.lit(0))
    place = F.size(F.filter(known, lambda start: start <= F.col("doc_id")))
    before = F.when(place > 1, place - 1).otherwise(F.lit(len(starts)))
    guest = F.array(F.struct(before.alias("range"), F.lit(True).alias("guest")))
    own = F.array(F.struct(place.alias("range"), F.lit(False).alias("guest")))
    spread = rows.select(
        F.explode(F.when(F.array_contains(known, F.col("doc_id")), F.concat(own, guest)).otherwise(own)).alias("at"),
        "doc_id",
        "text",
    ).select("at.*", "doc_id", "text")
    in_order = Window.partitionBy("range").orderBy("guest", "doc_id", "text")
    return spread.withColumn("next_text", F.lead("text").over(in_order))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy of it.

    The edit replaces the second half of a text's characters by the beginning
    of the next document. ``near_edited`` and ``near_next`` say how like the
    document's fingerprint is to that of the edited text and of the next one.
    """
    rows = with_next_text(read_documents(spark, tables))
    length = F.char_length("text")
    replaced = F.floor(length / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), length - replaced),
        F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), replaced),
    )
    in_order = Window.partitionBy("range").orderBy("guest", "doc_id", "text")
    marked = rows.select(
        "range",
        "guest",
        "doc_id",
        "text",
        length.cast("bigint").alias("n_chars"),
        F.when(~F.col("guest"), edited).alias("edited"),
        winnow(F.col("text")).alias("kept"),
    )
    return (
        marked.withColumn("next_kept", F.lead("kept").over(in_order))
        .where(~F.col("guest"))
        .select(
            "doc_id",
            "n_chars",
            F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
            "kept",
            "next_kept",
            winnow(F.col("edited")).alias("edited_kept"),
        )
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            as_text(F.col("kept")).alias("fingerprint"),
            as_text(F.col("edited_kept")).alias("edited_fingerprint"),
            likeness(hashes_of(F.col("kept")), hashes_of(F.col("edited_kept"))).alias("near_edited"),
            likeness(hashes_of(F.col("kept")), hashes_of(F.col("next_kept"))).alias("near_next"),
        )
    )
