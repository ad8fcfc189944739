-- Exact median and size of each (batch, type) group of deduplicated, complete readings.
WITH d AS (SELECT DISTINCT * FROM sensor_readings),
c AS (
  SELECT * FROM d
  WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL AND reading_type IS NOT NULL
    AND value IS NOT NULL AND NOT isnan(value)
)
SELECT batch_id, reading_type, median(value) AS median_value, count(*)::BIGINT AS readings
FROM c GROUP BY batch_id, reading_type
