-- Flagged readings with the value before and after repair and their score.
WITH d AS (SELECT DISTINCT * FROM sensor_readings),
c AS (
  SELECT * FROM d
  WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL AND reading_type IS NOT NULL
    AND value IS NOT NULL AND NOT isnan(value)
),
s AS (
  SELECT batch_id, reading_type, avg(value) AS m, stddev_pop(value) AS sd, median(value) AS med
  FROM c GROUP BY batch_id, reading_type
),
z AS (
  SELECT c.*, s.med,
    CASE WHEN s.sd IS NULL OR isnan(s.sd) OR s.sd = 0 THEN 0.0 ELSE abs(c.value - s.m) / s.sd END AS zscore
  FROM c JOIN s USING (batch_id, reading_type)
)
SELECT batch_id, sensor_id, timestamp, reading_type, msg_seq,
  value AS original_value, med AS replaced_value, zscore
FROM z WHERE zscore > 3
