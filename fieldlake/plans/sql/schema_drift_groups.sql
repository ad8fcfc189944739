-- Readable Parquet files grouped by exact schema.
SELECT column_names, column_types, count(*)::BIGINT AS files, sum(footer_rows)::BIGINT AS total_rows,
  min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM landing_files WHERE file_name LIKE '%.parquet' AND column_names IS NOT NULL
GROUP BY column_names, column_types
