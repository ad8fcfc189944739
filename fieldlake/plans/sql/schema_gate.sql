-- Schema gate per Parquet file from its listed columns.
WITH f AS (SELECT * FROM landing_files WHERE file_name LIKE '%.parquet')
SELECT file_name, batch_id, column_names IS NOT NULL AS readable,
  column_names IS NOT NULL AND len(list_filter(['battery_level', 'reading_type', 'sensor_id', 'timestamp', 'value'], lambda x: NOT list_contains(column_names, x))) = 0 AS accepted,
  CASE WHEN column_names IS NULL THEN []::VARCHAR[]
       ELSE list_filter(['battery_level', 'reading_type', 'sensor_id', 'timestamp', 'value'], lambda x: NOT list_contains(column_names, x)) END AS missing
FROM f
