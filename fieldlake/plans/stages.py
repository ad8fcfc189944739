"""The batch stages: ingest, transform, validate, load, and all four in order.

Each stage is a plan over DataFrames plus the writes that make it durable:

- ingest: new landing files (after the progress mark) pass the schema gate,
  lose incomplete rows and are stored per batch; the mark advances after
  the rows are stored;
- transform: every landing batch is cleaned and enriched and both stages are
  stored per batch; each file gets an outcome;
- validate: the transformed stage's types are checked, then the quality
  report is computed (and written as CSV when asked);
- load: transformed rows are published as one consolidated table and as a
  dataset partitioned by date and sensor.

Stage writes replace only the batches (or partitions) they touch, so any
stage can be re-run or replayed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldlake.operators import quality as Q
from fieldlake.operators import summaries as S
from fieldlake.operators.cleaning import clean, deduplicate, drop_incomplete
from fieldlake.operators.enrich import enrich, unparsable_batches
from fieldlake.schema import (
    BATCH,
    CRITICAL_COLUMNS,
    ENRICHED_SCHEMA,
    RAW_SCHEMA,
    SENSOR,
    TIMESTAMP,
)
from fieldlake.sinks import parquet as sinks
from fieldlake.sources import landing as L
from fieldlake.sources.marks import MarkStore
from fieldlake.session import cache_scope, new_run_dir

CLEANED_SCHEMA = T.StructType(
    [*RAW_SCHEMA.fields, T.StructField("is_outlier", T.BooleanType())]
)

# ---------------------------------------------------------------- ingest


def ingest_summary(complete_rows: DataFrame) -> DataFrame:
    """Per batch: rows kept, distinct sensors, and the smallest and largest
    timestamp text (binary order, unparsed)."""
    return complete_rows.groupBy(BATCH).agg(
        F.count("*").alias("total_records"),
        F.countDistinct(SENSOR).alias("unique_sensors"),
        F.min(TIMESTAMP).alias("min_time"),
        F.max(TIMESTAMP).alias("max_time"),
    )


def approx_ingest_summary(complete_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per batch: exact rows kept and a HyperLogLog estimate of distinct sensors."""
    return complete_rows.groupBy(BATCH).agg(
        F.count("*").alias("total_records"),
        F.approx_count_distinct(SENSOR, rsd).cast("double").alias("unique_sensors_est"),
    )


@dataclass
class IngestPlan:
    considered: DataFrame  # Parquet files after the mark, with gate columns
    rows: DataFrame  # complete rows of accepted batches
    summary: DataFrame  # one row per accepted batch

    def totals(self) -> DataFrame:
        """``files_processed, records_processed, files_skipped`` of the run."""
        s = self.summary.agg(
            F.count("*").alias("files_processed"),
            F.coalesce(F.sum("total_records"), F.lit(0)).cast("long").alias(
                "records_processed"
            ),
        )
        c = self.considered.agg(F.count("*").alias("_considered"))
        return s.join(c).select(
            "files_processed",
            "records_processed",
            (F.col("_considered") - F.col("files_processed")).alias("files_skipped"),
        )


def plan_ingest(manifest: DataFrame, raw_rows: DataFrame, mark: str | None) -> IngestPlan:
    """Lazy ingest of the files after ``mark``.

    ``raw_rows`` must hold the rows of (at least) the gate-passing files,
    tagged with ``batch_id``: a scan of the folder, or a stored readings table.
    """
    considered = L.gate(L.after_mark(manifest, mark))
    passing = considered.where("accepted").select(BATCH)
    rows = drop_incomplete(raw_rows.join(passing, BATCH, "left_semi"))
    return IngestPlan(considered, rows, ingest_summary(rows))


@dataclass
class IngestRun:
    mark_before: str | None
    mark_after: str | None
    stored: DataFrame  # rows stored by this run, read back
    summary: DataFrame
    totals: DataFrame
    considered: DataFrame


def ingest(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    marks: MarkStore,
) -> IngestRun:
    """Ingest the landing folder's new batches into ``store_dir``.

    Only files after the current mark are read at all; their footers decide
    the gate. Accepted rows are stored per batch (replacing that batch's
    earlier output), and only then does the mark advance.
    """
    mark = marks.current()
    manifest = L.read_manifest(spark, landing_dir, mark)
    passing_files = L.readable_nonempty(L.gate(manifest).where("accepted"))
    raw = L.scan(spark, passing_files)
    plan = plan_ingest(manifest, raw, mark)
    sinks.write_batches(plan.rows, store_dir, processed=plan.considered)
    stored = sinks.read_batches(spark, store_dir, RAW_SCHEMA)
    summary = ingest_summary(stored.join(plan.considered.select(BATCH), BATCH, "left_semi"))
    new_mark = summary.agg(F.max(BATCH)).first()[0]
    if new_mark is not None:
        marks.advance(new_mark)
    this_run = stored.join(summary.select(BATCH), BATCH, "left_semi")
    done = IngestPlan(plan.considered, this_run, summary)
    return IngestRun(mark, new_mark or mark, this_run, summary, done.totals(), plan.considered)


# ------------------------------------------------------------- transform


def _lacks_critical():
    critical = F.array(*[F.lit(c) for c in CRITICAL_COLUMNS])
    return F.size(F.array_except(critical, F.col("column_names"))) > 0


def _outcome(files: DataFrame, cleaned: DataFrame) -> DataFrame:
    bad = unparsable_batches(cleaned).select(BATCH, F.lit(True).alias("_bad"))
    counts = cleaned.groupBy(BATCH).agg(F.count("*").alias("_cleaned"))
    status = (
        F.when(F.col("column_names").isNull(), "unreadable")
        .when(F.col("footer_rows") == 0, "empty")
        .when(_lacks_critical(), "missing_column")
        .when(F.coalesce(F.col("_bad"), F.lit(False)), "bad_timestamp")
        .otherwise("transformed")
    )
    cleaned_rows = F.coalesce(F.col("_cleaned"), F.lit(0))
    return (
        files.join(bad, BATCH, "left")
        .join(counts, BATCH, "left")
        .withColumn("status", status)
        .select(
            BATCH,
            "status",
            F.col("footer_rows").alias("raw_rows"),
            F.when(F.col("status").isin("bad_timestamp", "transformed"), cleaned_rows)
            .cast("long")
            .alias("cleaned_rows"),
            F.when(F.col("status") == "transformed", cleaned_rows)
            .cast("long")
            .alias("transformed_rows"),
        )
    )


def transform_outcomes(manifest: DataFrame, raw_rows: DataFrame) -> DataFrame:
    """Per Parquet file: what a transform would make of it, and row counts.

    Statuses, first match wins: ``unreadable`` (no footer), ``empty`` (no
    rows), ``missing_column`` (lacks a critical column by exact name),
    ``bad_timestamp`` (a cleaned row's time does not parse), ``transformed``.
    A missing battery column reads as null and does not stop a batch.
    """
    files = L.parquet_files(manifest)
    eligible = files.where(
        F.col("column_names").isNotNull() & ~L.known_empty() & ~_lacks_critical()
    ).select(BATCH)
    # Outliers are replaced, never dropped, so counts need no statistics.
    return _outcome(files, drop_incomplete(deduplicate(raw_rows.join(eligible, BATCH, "left_semi"))))


def transform(
    spark: SparkSession,
    manifest: DataFrame,
    raw_rows: DataFrame,
    active_rules: DataFrame,
    cleaned_dir: str,
    transformed_dir: str,
) -> DataFrame:
    """Clean and enrich every batch, store both stages per batch, and return
    each file's outcome.

    The cleaned stage is written first and read back, so enrichment and the
    outcome counts start from stored rows instead of recomputing cleaning.
    """
    files = L.parquet_files(manifest)
    eligible = files.where(
        F.col("column_names").isNotNull() & ~L.known_empty() & ~_lacks_critical()
    ).select(BATCH)
    with cache_scope():
        sinks.write_batches(
            clean(raw_rows.join(eligible, BATCH, "left_semi")), cleaned_dir, processed=files
        )
    cleaned = sinks.read_batches(spark, cleaned_dir, CLEANED_SCHEMA, eligible)
    with cache_scope():
        sinks.write_batches(enrich(cleaned, active_rules), transformed_dir, processed=files)
    return _outcome(files, cleaned)


# -------------------------------------------------------------- validate

REPORT_SECTIONS = (
    "Schema Types",
    "Out-of-Range Counts",
    "Missing Values %",
    "Anomaly %",
    "Hourly Gaps",
    "Time Coverage",
)


def schema_types(enriched: DataFrame) -> DataFrame:
    """The five checked columns with their expected and actual logical types."""
    from fieldlake.schema import EXPECTED_LOGICAL_TYPES, logical_type

    types = {f.name: f.dataType for f in enriched.schema.fields}
    rows = [
        (name, want, logical_type(types[name]) if name in types else None)
        for name, want in EXPECTED_LOGICAL_TYPES
    ]
    return enriched.sparkSession.createDataFrame(
        rows, "column string, expected string, actual string"
    )


def validate(
    enriched: DataFrame,
    active_rules: DataFrame,
    report_path: str | None = None,
    stored_path: str | None = None,
) -> DataFrame:
    """Check types (raising on any mismatch), then return the long-form
    quality report; with ``report_path`` also write the one-row CSV report.

    ``stored_path`` is where the stage's files lie; their own footers are then
    checked, not the schema that ``enriched`` was read with."""
    spark = enriched.sparkSession
    stored = stored_path and not enriched.isEmpty()
    Q.check_types(spark.read.option("mergeSchema", True).parquet(stored_path) if stored else enriched)
    # Two passes over the rows; both reports are made from the few rows they leave.
    path, parts = new_run_dir(spark, "quality"), []
    for name, table in zip(("types", "hours"), S.summarise_quality(enriched, active_rules), strict=True):
        table.write.parquet(f"{path}/{name}")
        parts.append(spark.read.schema(table.schema).parquet(f"{path}/{name}"))
    parts = S.quality_sections(S.QualitySummary(*parts))
    report = Q.quality_report(enriched, active_rules, parts)
    if report_path:
        sinks.write_report_csv(
            {
                "Schema Types": schema_types(enriched),
                "Out-of-Range Counts": parts.out_of_range,
                "Missing Values %": parts.missing,
                "Anomaly %": parts.anomaly,
                "Hourly Gaps": (
                    parts.gaps,
                    [-F.col("missing_hours"), F.col("sensor_id"), F.col("reading_type")],
                ),
                "Time Coverage": (parts.coverage, [F.col("sensor_id")]),
            },
            report_path,
        )
    return report


def summarise(
    enriched: DataFrame, active_rules: DataFrame, summaries_dir: str, processed: DataFrame | None = None
) -> None:
    """Store what the quality report needs to know of the given batches.

    One of the ``processed`` batches that has no rows now loses its summary.
    """
    summary = S.summarise_quality(enriched, active_rules)
    sinks.write_batches(summary.types, f"{summaries_dir}/types", processed=processed)
    sinks.write_batches(summary.hours, f"{summaries_dir}/hours", processed=processed)


def report_from_summaries(stage: DataFrame, active_rules: DataFrame, summaries_dir: str) -> DataFrame:
    """The long-form quality report over all batches with a stored summary.

    Only the column types of ``stage`` are looked at, and checked as in :func:`validate`.
    """
    types, hours = (
        sinks.read_batches(stage.sparkSession, f"{summaries_dir}/{name}", T.StructType.fromDDL(ddl))
        for name, ddl in (("types", S.TYPES), ("hours", S.HOURS))
    )
    return Q.quality_report(stage, active_rules, S.quality_sections(S.QualitySummary(types, hours)))


# ------------------------------------------------------------------ load


def offer_transformed(spark: SparkSession, transformed_dir: str, name: str = "transformed_data") -> None:
    """Let SQL read the stored transformed stage under ``name``.

    Offered again, the relation shows what is stored by then. A stage without
    rows, or never written, is a relation without rows.
    """
    sinks.read_batches(spark, transformed_dir, ENRICHED_SCHEMA).createOrReplaceTempView(name)


def load(
    spark: SparkSession,
    transformed: DataFrame,
    consolidated_path: str,
    published_path: str,
    keys=sinks.PUBLISH_KEYS,
) -> bool:
    """Publish transformed rows: one consolidated Snappy table and a dataset
    partitioned by ``keys`` (date, then sensor; date alone without a sensor
    column). Returns False, writing nothing, when there are no rows."""
    if transformed.isEmpty():
        return False
    keys = [k for k in keys if k in transformed.columns]
    if "date" not in transformed.columns:
        from fieldlake.functions.timestamps import written_date

        transformed = transformed.withColumn("date", written_date(F.col(TIMESTAMP).cast("string")))
        keys = ["date", *[k for k in keys if k != "date"]]
    sinks.write_consolidated(transformed, consolidated_path)
    sinks.write_published(transformed, published_path, keys)
    return True


def merge_published(
    spark: SparkSession, new_rows: DataFrame, published_path: str, keys=sinks.PUBLISH_KEYS
) -> None:
    """Upsert batches into a published dataset.

    Each partition touched by ``new_rows`` is rewritten as its existing rows
    minus those of the incoming batches, plus the incoming rows; untouched
    partitions keep their files. A re-delivered batch therefore replaces its
    own earlier rows instead of doubling them. The rewritten rows are
    stored aside first, because Spark cannot overwrite a partition it is reading
    in the same job.
    """
    keys = list(keys)
    if not sinks.exists(spark, published_path):
        sinks.write_published(new_rows, published_path, keys)
        return
    existing = sinks.read_published(spark, published_path, keys)
    touched = new_rows.select(*keys).distinct()
    incoming = new_rows.select(BATCH).distinct()
    kept = (
        existing.join(touched, [existing[k].eqNullSafe(touched[k]) for k in keys], "left_semi")
        .join(incoming, BATCH, "left_anti")
    )
    merged = kept.unionByName(new_rows.select(*existing.columns))
    sinks.write_published(_staged(merged, "merge"), published_path, keys)


def _staged(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` stored aside as a plain table, which has few files however many
    partitions they come from, and read back."""
    path = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def compact_published(spark: SparkSession, path: str) -> DataFrame:
    """Rewrite partitions of several files as one file each; leave the others.

    Returns ``date, sensor_id, files_before, files_after, rows``. The rewritten
    rows are staged and compared with the stored ones before they replace them.
    """
    keys = list(sinks.PUBLISH_KEYS)
    root = new_run_dir(spark, "compact")
    sinks.partition_files(spark, path).write.parquet(f"{root}/before")
    before = spark.read.parquet(f"{root}/before")
    several = before.where("files > 1").select(*keys)
    stored = sinks.read_published(spark, path)
    same = [stored[k].eqNullSafe(several[k]) for k in keys]
    scattered = stored.join(several, same, "left_semi")
    if not several.isEmpty():
        staged = _staged(scattered, "compact-rows")
        if _fingerprint(staged) != _fingerprint(scattered):
            raise RuntimeError(f"compaction of {path} would change its rows")
        _write_whole_partitions(staged, path, keys)
    after = sinks.partition_files(spark, path).withColumnRenamed("files", "files_after")
    earlier = before.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("files").alias("files_before"))
    return after.join(earlier, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]).select(
        *keys, "files_before", "files_after", "rows"
    )


def _write_whole_partitions(rows: DataFrame, path: str, keys: list[str]) -> None:
    """One file for each partition, so one task writes each of them."""
    writer = rows.repartition(*keys).write.partitionBy(*keys).mode("overwrite").options(**sinks.MANY_FILES)
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)


def _fingerprint(rows: DataFrame):
    """Number of rows and a sum of their hashes, whatever their order."""
    return rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38)"))).first()


def replace_published_batches(
    spark: SparkSession, batch_rows: DataFrame, batches: DataFrame, published_path: str,
    keys=sinks.PUBLISH_KEYS,
) -> None:
    """Replace the published rows of ``batches`` with ``batch_rows``.

    Partitions holding old rows of those batches, or receiving new ones, are
    rewritten with the other batches' rows kept; nothing else is touched.
    """
    keys = list(keys)
    existing = sinks.read_published(spark, published_path, keys)
    old = existing.join(batches.select(BATCH).distinct(), BATCH, "left_semi")
    touched = old.select(*keys).unionByName(batch_rows.select(*keys)).distinct()
    kept = existing.join(
        touched, [existing[k].eqNullSafe(touched[k]) for k in keys], "left_semi"
    ).join(batches.select(BATCH).distinct(), BATCH, "left_anti")
    merged = kept.unionByName(batch_rows.select(*existing.columns))
    sinks.write_published(_staged(merged, "replace"), published_path, keys)


def reprocess(
    spark: SparkSession,
    landing_dir: str,
    batches: DataFrame,
    active_rules: DataFrame,
    cleaned_dir: str,
    transformed_dir: str,
    published_path: str,
) -> DataFrame:
    """Re-run cleaning, enrichment and publication for ``batches`` (one
    ``batch_id`` column) after their files were repaired.

    Only those batches' stage outputs are replaced, and only the published
    partitions they touch (before or after) are rewritten, keeping other
    batches' rows there. Returns the outcome of the re-run files.
    """
    manifest = L.read_manifest(spark, landing_dir).join(batches, BATCH, "left_semi")
    raw = L.scan(spark, L.readable_nonempty(manifest))
    outcome = transform(spark, manifest, raw, active_rules, cleaned_dir, transformed_dir)
    fresh = sinks.read_batches(spark, transformed_dir, ENRICHED_SCHEMA, batches)
    replace_published_batches(spark, fresh, batches, published_path)
    return outcome


# ------------------------------------------------------------- whole run


@dataclass
class RunPaths:
    root: str

    @property
    def ingested(self):
        return f"{self.root}/ingested"

    @property
    def cleaned(self):
        return f"{self.root}/cleaned"

    @property
    def transformed(self):
        return f"{self.root}/transformed"

    @property
    def report(self):
        return f"{self.root}/quality_report"

    @property
    def consolidated(self):
        return f"{self.root}/final/consolidated"

    @property
    def published(self):
        return f"{self.root}/final/partitioned"

    @property
    def marks(self):
        return f"{self.root}/marks"


def run_all(
    spark: SparkSession,
    landing_dir: str,
    rules_table: DataFrame,
    paths: RunPaths,
    marks: MarkStore | None = None,
) -> DataFrame:
    """Ingest, transform, validate and load the batches ingest accepts.

    A type mismatch in the transformed stage stops the run before loading
    (:class:`fieldlake.operators.quality.SchemaMismatch`); quality findings
    never do. The batches join those that earlier runs published. Returns the
    published rows of this run's batches.
    """
    from fieldlake.operators.calibration import ACTIVE, preset

    marks = marks or MarkStore(spark, paths.marks)
    run = ingest(spark, landing_dir, paths.ingested, marks)
    accepted = run.summary.select(BATCH)
    if accepted.isEmpty():
        return spark.createDataFrame([], ENRICHED_SCHEMA)
    manifest = L.read_manifest(spark, landing_dir)
    accepted_files = manifest.join(accepted, BATCH, "left_semi")
    active = preset(rules_table, ACTIVE)
    transform(spark, accepted_files, run.stored, active, paths.cleaned, paths.transformed)
    stage = sinks.read_batches(spark, paths.transformed, ENRICHED_SCHEMA, accepted)
    with cache_scope():
        validate(stage, active, paths.report, paths.transformed).count()
    if not stage.isEmpty():
        merge_published(spark, stage, paths.published)
        everything = sinks.read_batches(spark, paths.transformed, ENRICHED_SCHEMA)
        sinks.write_consolidated(everything, paths.consolidated)
    published = sinks.read_published(spark, paths.published)
    return published.join(accepted, BATCH, "left_semi")
