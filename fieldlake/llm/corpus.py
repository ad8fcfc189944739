"""Reading the tables and sizing the work of the corpus operators."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def read_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/embeddings.parquet")


def text_bytes(documents: DataFrame) -> int:
    """Bytes of text in ``documents``; groups are sized by it, so that each
    holds about the same amount however large the corpus is."""
    return documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def group_count(spark: SparkSession, total: int, each: int) -> int:
    """Groups of about ``each`` units, but no fewer than shuffle partitions."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / each))
