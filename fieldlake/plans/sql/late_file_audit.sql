-- Parquet files first seen by a run whose starting mark was already at or past their batch id.
WITH runs AS (SELECT run_id, started_at, lag(mark) OVER (ORDER BY started_at, run_id) AS read_mark FROM ingest_marks),
f AS (SELECT f0.file_name, f0.batch_id, f0.arrived_at,
        (SELECT r.run_id FROM runs r WHERE r.started_at >= f0.arrived_at
         ORDER BY r.started_at, r.run_id LIMIT 1) AS seen_by_run
      FROM landing_files f0 WHERE f0.file_name LIKE '%.parquet')
SELECT f.file_name, f.batch_id, f.arrived_at, f.seen_by_run, r.read_mark AS blocking_mark
FROM f JOIN runs r ON r.run_id = f.seen_by_run
WHERE r.read_mark IS NOT NULL AND r.read_mark <> '' AND f.batch_id <= r.read_mark
