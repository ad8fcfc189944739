"""The landing folder: listing, footer manifest, schema gate and scans.

Gateways drop one Parquet file per day into a flat landing folder; the file
stem is the batch id and sorts by day first. Files drift in schema (missing
or renamed columns, integer batteries, timestamp-typed times) and some are
broken (zero bytes, unreadable footers, zero rows, partial uploads, other
formats).

The pieces:

- :func:`list_files` lists the folder through Hadoop's ``FileSystem`` (file
  metadata only, as Spark's own file index does; zero-byte files included).
- :func:`read_manifest` reads every Parquet footer on the executors
  (``mapInPandas`` over the listing) and never touches row data. Its
  columns are those of a ``landing_files`` table, so a stored listing and a
  live folder are interchangeable.
- :func:`gate` checks required column names from the manifest.
- :func:`scan` reads the chosen files with one Parquet scan per distinct
  schema, normalises each to the raw reading schema and unions them by
  name; the batch id comes from the file name.
- :func:`file_outcomes` compares rows read with the footer counts, so that a
  file Spark could only partly read is reported, never silently shortened.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldlake.schema import BATCH, RAW_COLUMNS, RAW_SCHEMA, REQUIRED_COLUMNS
from fieldlake.session import configure

PARQUET_SUFFIX = ".parquet"

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("footer_rows", T.LongType()),
        T.StructField("column_names", T.ArrayType(T.StringType())),
        T.StructField("column_types", T.ArrayType(T.StringType())),
    ]
)


def batch_of(file_name: Column) -> Column:
    """The batch id of a file name: the name without ``.parquet``, else null."""
    return F.when(
        file_name.endswith(PARQUET_SUFFIX),
        F.regexp_replace(file_name, r"\.parquet$", ""),
    )


def list_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per regular file directly under ``landing_dir``:
    ``file_name, path, size_bytes, arrived_at`` (modification time)."""
    configure(spark)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(landing_dir)
    fs = root.getFileSystem(conf)
    rows = []
    for status in fs.listStatus(root):
        if not status.isFile():
            continue
        name = status.getPath().getName()
        rows.append(
            (
                name,
                status.getPath().toString(),
                int(status.getLen()),
                pd.Timestamp(int(status.getModificationTime()), unit="ms").to_pydatetime(),
            )
        )
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def footer_reader():
    """A ``mapInPandas`` function reading the Parquet footer of each listed file.

    It is built by this factory so that Spark ships it to executors by value:
    executors need pyarrow, not this package.
    """

    def read_footers(batches):
        import re

        import pandas as pd
        import pyarrow as pa
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        def type_name(t) -> str:
            if pa.types.is_timestamp(t):
                return f"timestamp[{t.unit}]"
            if pa.types.is_large_string(t):
                return "string"
            return str(t)

        for pdf in batches:
            names, types, counts = [], [], []
            for path, size in zip(pdf["path"], pdf["size_bytes"]):
                col_names = col_types = n = None
                if size and size > 0:
                    if path.startswith("file:"):
                        fs, p = pafs.LocalFileSystem(), path[len("file:") :]
                        while p.startswith("//"):
                            p = p[1:]
                    else:
                        fs, p = pafs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))
                    # A store that can't be read raises; a file that isn't Parquet,
                    # or whose footer makes no sense, counts as unreadable.
                    with fs.open_input_file(p) as f:
                        try:
                            meta = pq.read_metadata(f)
                            schema = meta.schema.to_arrow_schema()
                            col_names = list(schema.names)
                            col_types = [type_name(t) for t in schema.types]
                            n = int(meta.num_rows)
                        except pa.ArrowInvalid:
                            pass
                        except OSError as error:
                            if "thrift" not in str(error):
                                raise
                names.append(col_names)
                types.append(col_types)
                counts.append(n)
            out = pdf.copy()
            out["footer_rows"] = pd.array(counts, dtype="Int64")
            out["column_names"] = names
            out["column_types"] = types
            yield out[
                ["file_name", "path", "arrived_at", "size_bytes", "footer_rows",
                 "column_names", "column_types"]
            ]

    return read_footers


def read_manifest(spark: SparkSession, landing_dir: str, mark: str | None = None) -> DataFrame:
    """Listing plus footer facts for every file in the landing folder, or only
    for the Parquet files after ``mark``; others are then not opened.

    Footers are read by executors, a partition of file paths per task.
    """
    listing = list_files(spark, landing_dir)
    if mark:
        listing = after_mark(listing.withColumn(BATCH, batch_of(F.col("file_name"))), mark).drop(BATCH)
    footer_schema = T.StructType(
        [f for f in MANIFEST_SCHEMA.fields if f.name != "batch_id"]
    )
    parts = max(1, min(listing.count() // 64 + 1, spark.sparkContext.defaultParallelism))
    manifest = listing.repartition(parts).mapInPandas(footer_reader(), footer_schema)
    return manifest.withColumn(BATCH, batch_of(F.col("file_name"))).select(
        *[f.name for f in MANIFEST_SCHEMA.fields]
    )


def parquet_files(manifest: DataFrame) -> DataFrame:
    """Manifest rows of files named ``*.parquet``."""
    return manifest.where(F.col("file_name").endswith(PARQUET_SUFFIX))


def gate(manifest: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Schema gate per Parquet file, from footers only.

    ``readable`` means the footer could be read; ``missing`` lists the
    required names (exact case) absent from the file, sorted, and is empty
    for unreadable files; ``accepted`` is readable with nothing missing.
    """
    req = F.array(*[F.lit(c) for c in sorted(required)])
    readable = F.col("column_names").isNotNull()
    missing = F.when(readable, F.array_sort(F.array_except(req, F.col("column_names")))).otherwise(
        F.array().cast("array<string>")
    )
    return parquet_files(manifest).select(
        "*",
        readable.alias("readable"),
        missing.alias("missing"),
    ).withColumn("accepted", F.col("readable") & (F.size("missing") == 0))


def _normalise(df: DataFrame, names: Sequence[str], types: Sequence[str]) -> DataFrame:
    """Map one schema group onto the raw reading schema by exact names."""
    physical = dict(zip(names, types))
    cols = []
    for field in RAW_SCHEMA.fields:
        if field.name == BATCH:
            cols.append(batch_of(F.col("_metadata.file_name")).alias(BATCH))
            continue
        kind = physical.get(field.name)
        if kind is None:
            c = F.lit(None).cast(field.dataType)
        elif kind.startswith("timestamp"):
            c = F.date_format(F.col(f"`{field.name}`"), "yyyy-MM-dd HH:mm:ss")
            c = c.cast(field.dataType) if field.dataType != T.StringType() else c
        else:
            c = F.col(f"`{field.name}`").try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols, F.col("_metadata.file_name").alias("_file_name"))


def scan(
    spark: SparkSession,
    files: DataFrame,
    ignore_corrupt: bool = True,
    keep_file_name: bool = False,
) -> DataFrame:
    """Rows of the given manifest files, one Parquet scan per distinct schema.

    ``files`` must hold readable Parquet files (``column_names`` not null).
    Only the file paths and the distinct schemas reach the driver; rows are
    read by executors. A file of which fewer rows can be read than its footer
    states gives none, unless ``keep_file_name`` leaves that check to the caller.
    """
    configure(spark)
    groups = (
        files.where(F.col("column_names").isNotNull())
        .groupBy("column_names", "column_types")
        .agg(F.collect_list("path").alias("paths"))
        .collect()
    )
    parts = []
    for g in groups:
        reader = spark.read.option("ignoreCorruptFiles", str(ignore_corrupt).lower())
        df = reader.parquet(*g["paths"])
        parts.append(_normalise(df, g["column_names"], g["column_types"]))
    if not parts:
        empty = spark.createDataFrame([], RAW_SCHEMA)
        out = empty.withColumn("_file_name", F.lit(None).cast("string"))
    else:
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
    if parts and not keep_file_name:
        out = verified(out, file_outcomes(files, out))
    cols = list(RAW_COLUMNS) + (["_file_name"] if keep_file_name else [])
    return out.select(*cols)


def file_outcomes(manifest: DataFrame, rows_with_file: DataFrame) -> DataFrame:
    """Status of every Parquet file: ``unreadable``, ``empty`` or ``read``.

    ``rows_read`` counts rows actually scanned; a file whose count differs
    from its footer is reported unreadable with ``rows_read`` 0.
    """
    # A bare count is answered from page headers and misses damaged pages. The
    # largest hash over all columns is part of the outcome, so that every counted
    # row was decoded.
    data = [c for c in rows_with_file.columns if c not in ("_file_name", BATCH)]
    counts = rows_with_file.groupBy(F.col("_file_name").alias("file_name")).agg(
        F.count(F.lit(1)).alias("_scanned"), F.max(F.xxhash64(*data)).alias("_decoded")
    )
    files = parquet_files(manifest).join(counts, "file_name", "left")
    scanned = F.coalesce(F.col("_scanned"), F.lit(0))
    status = (
        F.when(F.col("column_names").isNull(), "unreadable")
        .when(F.col("footer_rows") == 0, "empty")
        .when((scanned == F.col("footer_rows")) & F.col("_decoded").isNotNull(), "read")
        .otherwise("unreadable")
    )
    return files.select(
        "file_name",
        status.alias("status"),
        F.when(status == "read", scanned).otherwise(F.lit(0)).cast("long").alias("rows_read"),
        F.col("footer_rows").cast("long").alias("footer_rows"),
    )


def verified(rows_with_file: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Rows of files whose full content was read (status ``read``)."""
    good = outcomes.where(F.col("status") == "read").select(
        F.col("file_name").alias("_file_name")
    )
    return rows_with_file.join(good, "_file_name", "left_semi")


def after_mark(manifest: DataFrame, mark: str | None) -> DataFrame:
    """Parquet files whose batch id sorts after ``mark`` (binary string order).

    No mark, or an empty one, keeps every Parquet file.
    """
    files = parquet_files(manifest)
    if mark:
        files = files.where(F.col(BATCH) > F.lit(mark))
    return files


def known_empty() -> Column:
    """The footer says the file has no rows (an unknown count is not empty)."""
    return F.coalesce(F.col("footer_rows") == 0, F.lit(False))


def readable_nonempty(files: DataFrame) -> DataFrame:
    """Files whose footer could be read and does not say they are empty."""
    return files.where(F.col("column_names").isNotNull() & ~known_empty())
