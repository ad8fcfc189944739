"""Parquet sinks: per-batch stage tables and the published dataset.

Stage tables are partitioned by ``batch_id``. Writes use dynamic partition
overwrite, so re-running a batch replaces exactly that batch's earlier
output and leaves every other batch alone -- a replayed or repaired batch
can never appear twice.

The published dataset is partitioned by ``date`` and ``sensor_id``; keys
live in the folder names only and are read back with an explicit schema so
that ``0000042`` stays text and dates stay dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldlake.schema import BATCH, ENRICHED_COLUMNS, ENRICHED_SCHEMA
from fieldlake.session import new_run_dir

PUBLISH_KEYS = ("date", "sensor_id")

# For writes of very many small files. Tasks put their files in place by themselves, so
# that the driver need not move those of each partition in turn. On a local or mounted
# disk no checksum file lies beside each file, as Parquet pages have their own.
MANY_FILES = {
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop's file system for the path."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _dynamic(writer):
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def write_batches(
    df: DataFrame,
    path: str,
    sort_by: Sequence[str] | None = None,
    processed: DataFrame | None = None,
) -> None:
    """Store rows partitioned by batch, replacing only the batches present.

    ``processed`` names all batches that the run handled. What one of them had
    stored before goes, too, if it has no rows now.

    Each batch lands in one file. Rows that lie together by batch already, as after
    cleaning, are not moved for that.
    With ``sort_by``, rows are instead range-partitioned on (batch, sort
    keys) and sorted within each task, so every batch folder's files, read
    in name order, hold the batch in that order.
    """
    spark = df.sparkSession
    before = None
    if processed is not None and exists(spark, path):
        before = _batch_files(spark, path).join(processed.select(BATCH).distinct(), BATCH, "left_semi")
        listing = new_run_dir(spark, "stored-files")
        before.write.parquet(listing)
        before = spark.read.schema(before.schema).parquet(listing)
    if sort_by:
        keys = [BATCH, *sort_by]
        df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    else:
        df = df.repartition(BATCH)
    _dynamic(df.write.partitionBy(BATCH)).parquet(path)
    if before is not None:
        # A file that is still there belongs to a batch that this run gave no rows.
        outdated = before.join(_batch_files(spark, path), [BATCH, "file_path"], "left_semi")
        folder = F.regexp_extract("file_path", "^(.*)/[^/]+$", 1)
        nothing = spark.createDataFrame([], df.drop(BATCH).schema)
        for row in outdated.select(folder.alias("folder")).distinct().toLocalIterator():
            nothing.write.mode("overwrite").parquet(row["folder"])


def _batch_files(spark: SparkSession, path: str) -> DataFrame:
    """``batch_id, file_path`` of the files in a stage that hold rows."""
    stage = spark.read.schema(f"{BATCH} string").option("basePath", path).parquet(path)
    return stage.select(BATCH, "_metadata.file_path").distinct()


def read_batches(
    spark: SparkSession, path: str, schema: T.StructType, batches: DataFrame | None = None
) -> DataFrame:
    """Read a batch-partitioned stage back with its full schema; a stage never
    written has no rows."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    if batches is not None:
        df = df.join(batches.select(BATCH).distinct(), BATCH, "left_semi")
    return df.select(*[f.name for f in schema.fields])


def write_consolidated(df: DataFrame, path: str, single_file: bool = False) -> None:
    """All rows as one Snappy Parquet table (one file only on request)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("compression", "snappy").parquet(path)


def write_published(
    df: DataFrame, path: str, keys: Sequence[str] = PUBLISH_KEYS
) -> None:
    """Write rows partitioned by ``keys`` (date, then sensor), replacing only
    the partitions present in ``df``.

    Rows are rebalanced on the keys: each partition folder gets few files,
    small partitions share a writing task, and adaptive execution splits a
    partition that holds a large share of the rows (a busy shared sensor id
    on one day) over several tasks instead of one.
    """
    keys = list(keys)
    (
        _dynamic(df.hint("rebalance", *keys).write.partitionBy(*keys))
        .options(**MANY_FILES)
        .option("compression", "snappy")
        .parquet(path)
    )


def published_schema(keys: Sequence[str] = PUBLISH_KEYS, schema=ENRICHED_SCHEMA) -> T.StructType:
    """Schema to read a published dataset with: data columns, then keys."""
    data = [f for f in schema.fields if f.name not in keys]
    key_fields = [f for f in schema.fields if f.name in keys]
    return T.StructType(data + key_fields)


def read_published(
    spark: SparkSession,
    path: str,
    keys: Sequence[str] = PUBLISH_KEYS,
    schema: T.StructType = ENRICHED_SCHEMA,
) -> DataFrame:
    """Read a published dataset back in the transformed column order.

    Partition values come from the folder names and are typed by
    ``schema``, so numeric-looking sensor ids stay text. A dataset never
    written has no rows.
    """
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    df = (
        spark.read.schema(published_schema(keys, schema))
        .option("basePath", path)
        .parquet(path)
    )
    return df.select(*[f.name for f in schema.fields if f.name in df.columns])


def partition_files(spark: SparkSession, path: str) -> DataFrame:
    """``date, sensor_id, files, bytes, rows`` of each partition as it is stored."""
    if not exists(spark, path):
        return spark.createDataFrame([], "date date, sensor_id string, files long, bytes long, rows long")
    stored = spark.read.schema(published_schema()).option("basePath", path).parquet(path)
    files = stored.groupBy(*PUBLISH_KEYS, "_metadata.file_path", "_metadata.file_size").agg(
        F.count("*").alias("rows")
    )
    return files.groupBy(*PUBLISH_KEYS).agg(
        F.count("*").alias("files"), F.sum("file_size").alias("bytes"), F.sum("rows").alias("rows")
    )


def read_consolidated(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ENRICHED_SCHEMA).parquet(path).select(*ENRICHED_COLUMNS)


def write_report_csv(sections: dict, path: str) -> None:
    """Write the quality report as CSV: one header of section names and one
    row whose cells hold each section's records as a JSON array.

    ``sections`` maps a header to a DataFrame, or to ``(DataFrame, keys)``
    where ``keys`` are column expressions giving the record order. Each
    section is reduced to one JSON text and the cells are pivoted into a
    single row. The report's one-row shape puts each section in one cell,
    so this is meant for report-sized sections.
    """
    cells = None
    for name, spec in sections.items():
        df, keys = spec if isinstance(spec, tuple) else (spec, [])
        record = F.struct(*df.columns)
        if keys:
            entry = F.struct(F.struct(*keys).alias("k"), record.alias("r"))
            records = F.transform(F.sort_array(F.collect_list(entry)), lambda e: e["r"])
        else:
            records = F.collect_list(record)
        cell = df.agg(
            F.lit(name).alias("section"),
            F.coalesce(
                F.to_json(records, {"ignoreNullFields": "false"}), F.lit("[]")
            ).alias("cell"),
        )
        cells = cell if cells is None else cells.unionByName(cell)
    names = list(sections)
    row = cells.groupBy().pivot("section", names).agg(F.first("cell")).select(*names)
    row.coalesce(1).write.mode("overwrite").option("header", True).option(
        "escape", '"'
    ).csv(path)
