"""Exact deduplication of a growing table of documents, in SQL functions.

A stream reads the table's files, each once. Its state, kept on disk and in the
stream's checkpoint without expiry, holds a row per digest of a text: the
document that stays, where its text lies (file and row), and how many rows had
that digest. A digest only makes two texts suspects: the whole texts are compared
before one of them goes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.session import new_run_dir

# Files taken up together hold about this much.
BYTES_AT_ONCE = 10**12

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # All stores of an executor share a fixed amount of memory; the rest is on disk.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Between the steps of a run, and after it, executors hold no local copy.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _entries(documents: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """``digest``, ``entry`` (the document's id and where its text lies) and ``text``."""
    text = F.coalesce("text", F.lit(""))
    place = (F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return documents.select(digest(text).alias("digest"), F.struct("doc_id", *place).alias("entry"), text.alias("text"))


def remember(spark: SparkSession, table: str, memory: str, digest: Callable[[Column], Column] = sha256) -> None:
    """Take the files of ``table`` that ``memory`` doesn't know yet into its state.

    ``table`` is a Parquet file or a folder of such files, ``memory`` a folder that all
    executors share. A run that was cut short goes on where it stopped. The number
    of shuffle partitions at the first run stays that of the state.
    """
    session = spark.newSession()
    for key in ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes"):
        session.conf.set(key, spark.conf.get(key))
    for key, value in _STATE_SETTINGS.items():
        session.conf.set(key, value)
    arrivals = (
        session.readStream.schema(session.read.parquet(table).schema)
        .option("maxBytesPerTrigger", BYTES_AT_ONCE)
        # A stream takes a folder or a pattern, so a single file is given as a pattern.
        .parquet(f"{table[:-1]}[{table[-1]}]")
    )
    (
        _entries(arrivals, digest)
        .groupBy("digest")
        .agg(F.max("entry").alias("keeper"), F.count(F.lit(1)).alias("copies"))
        .writeStream.format("noop")
        .outputMode("update")
        .option("checkpointLocation", memory)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def remembered(spark: SparkSession, memory: str) -> DataFrame:
    """``digest, keeper, copies`` of every digest in ``memory``."""
    state = spark.read.format("statestore").load(memory)
    keeper, copies = state.schema["value"].dataType.names
    return state.select("key.digest", F.col("value")[keeper].alias("keeper"), F.col("value")[copies].alias("copies"))


def _stored(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def decide(spark: SparkSession, table: str, memory: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """For each row of ``table`` the document that stays of all with its text.

    Returns ``doc_id, keep_id, group_size, kept, digest``. Of rows with equal text the one with
    the largest ``doc_id`` stays; among repeated ids that is the last row, and a
    row without id stays only if no equal row has one. A null text counts as
    empty. Every file of ``table`` must have been remembered.
    """
    path = new_run_dir(spark, "exact-copies")
    # Texts move once; only those with a known digest in common stay in the result.
    rows = _stored(
        _entries(spark.read.parquet(table), digest)
        .join(remembered(spark, memory), "digest")
        .withColumn("text", F.when(F.col("copies") > 1, F.col("text"))),
        f"{path}/rows",
    )
    suspects = rows.where("copies > 1")
    keepers = suspects.where("entry = keeper").select("digest", F.col("text").alias("kept_text"))
    compared = _stored(
        suspects.join(keepers, "digest")
        .withColumn("same", F.col("text") == F.col("kept_text"))
        .withColumn("text", F.when(~F.col("same"), F.col("text")))
        .drop("kept_text"),
        f"{path}/compared",
    )
    # Different texts of one digest are grouped anew by the texts themselves.
    others = compared.where("not same").select("digest", "entry", "text")
    regrouped = others.groupBy("digest", "text").agg(F.max("entry").alias("keeper"), F.count(F.lit(1)).alias("copies"))
    fewer = others.groupBy("digest").agg(F.count(F.lit(1)).alias("others"))
    same = (
        compared.where("same")
        .join(fewer, "digest", "left")
        .withColumn("copies", F.col("copies") - F.coalesce("others", F.lit(0)))
    )
    columns = ["digest", "entry", "keeper", "copies"]
    return (
        rows.where("copies = 1")
        .select(columns)
        .unionByName(same.select(columns))
        .unionByName(others.join(regrouped, ["digest", "text"]).select(columns))
        .select(
            "entry.doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            F.col("copies").alias("group_size"),
            (F.col("entry") == F.col("keeper")).alias("kept"),
            "digest",
        )
    )


def documents_without_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the one that stays of all with exactly its text."""
    table, memory = f"{tables}/documents.parquet", new_run_dir(spark, "known-texts")
    remember(spark, table, memory)
    return decide(spark, table, memory).withColumnRenamed("digest", "text_sha256")
