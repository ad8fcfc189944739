"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before kept, as a table with the
columns of ``documents``, and reads its input from files when run by ``run``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.llm.corpus import read_documents
from fieldlake.llm.language_id import UNDETERMINED, fit, identify
from fieldlake.llm.line_dedup import deduplicate_lines
from fieldlake.llm.mixing import mix_documents
from fieldlake.llm.packing import pack_documents, vocabulary_file
from fieldlake.llm.similar_documents import group_similar
from fieldlake.session import new_run_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in some language, with that language; texts without words go."""
    return (
        identify(docs, fit(docs))
        .where(F.col("lang_pred") != UNDETERMINED)
        .withColumn("lang", F.col("lang_pred"))
        .select(docs.columns)
    )


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stood before; those left with no text go."""
    return (
        deduplicate_lines(docs)
        .where((F.col("lines_removed") == 0) | (F.trim("text") != ""))
        .withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
        .select(docs.columns)
    )


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of nearly equal ones, once if its row is repeated.

    Few documents go, so the others are kept by the absence of their ids. These and the
    repeated ids are stored first: Spark then knows their size and need not move the
    texts where they are few. Rows without ``doc_id`` are in no group and stay.
    """
    path = new_run_dir(spark, "similar")
    group_similar(docs).where(F.col("doc_id") != F.col("component_id")).select("doc_id").write.parquet(f"{path}/later")
    docs.groupBy("doc_id").count().where("doc_id is not null and count > 1").select("doc_id").write.parquet(f"{path}/repeated")
    later, repeated = (spark.read.parquet(f"{path}/{name}") for name in ("later", "repeated"))
    others = F.struct(*(c for c in docs.columns if c not in ("doc_id", "text")))
    once = (
        docs.join(repeated, "doc_id", "left_semi")
        .groupBy("doc_id", "text")
        .agg(F.min(others).alias("others"))
        .select("doc_id", "text", "others.*")
    )
    distinct = docs.join(repeated, "doc_id", "left_anti").unionByName(once)
    return distinct.join(later, "doc_id", "left_anti").select(docs.columns)


def sample_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample in which sources, languages and topics have their target shares.

    Documents without a language or source are sampled like others. Rows are chosen by
    a hash of their id, so repeated ones stay or go together.
    """
    return mix_documents(docs).where("sampled").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences.

    A null or empty text is an end-of-text token alone; a repeated row is packed twice.
    """
    return pack_documents(docs, vocabulary_file())


STAGES = [
    ("language", identify_language),
    ("lines", remove_repeated_lines),
    ("similar", keep_one_of_similar),
    ("mix", sample_mix),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training sequences of all documents in ``sf_dir``."""
    path = new_run_dir(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
