-- Files processed, records kept and files skipped by one ingest run from the stored mark.
WITH m AS (SELECT coalesce((SELECT mark FROM ingest_marks ORDER BY run_id DESC LIMIT 1), '') AS mark),
considered AS (SELECT landing_files.* FROM landing_files, m WHERE file_name LIKE '%.parquet'
               AND (m.mark = '' OR batch_id > m.mark)),
kept AS (SELECT batch_id, count(*) AS n FROM sensor_readings WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL AND reading_type IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) GROUP BY batch_id),
acc AS (SELECT c.batch_id, k.n FROM considered c JOIN kept k USING (batch_id)
        WHERE c.column_names IS NOT NULL AND list_has_all(c.column_names, ['sensor_id', 'timestamp', 'reading_type', 'value', 'battery_level']))
SELECT (SELECT count(*) FROM acc)::BIGINT AS files_processed,
  (SELECT coalesce(sum(n), 0) FROM acc)::BIGINT AS records_processed,
  ((SELECT count(*) FROM considered) - (SELECT count(*) FROM acc))::BIGINT AS files_skipped
