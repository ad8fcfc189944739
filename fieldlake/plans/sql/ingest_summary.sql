-- Per batch accepted with no mark: rows kept, distinct sensors, timestamp text bounds.
WITH acc AS (SELECT batch_id FROM landing_files WHERE file_name LIKE '%.parquet'
             AND column_names IS NOT NULL AND list_has_all(column_names, ['sensor_id', 'timestamp', 'reading_type', 'value', 'battery_level'])),
r AS (SELECT * FROM sensor_readings WHERE batch_id IN (SELECT batch_id FROM acc) AND sensor_id IS NOT NULL AND timestamp IS NOT NULL AND reading_type IS NOT NULL AND value IS NOT NULL AND NOT isnan(value))
SELECT batch_id, count(*)::BIGINT AS total_records, count(DISTINCT sensor_id)::BIGINT AS unique_sensors,
  min(timestamp) AS min_time, max(timestamp) AS max_time
FROM r GROUP BY batch_id
