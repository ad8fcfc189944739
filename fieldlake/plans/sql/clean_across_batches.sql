-- Cleaning with all batches pooled: a re-sent reading kept once with its
-- smallest batch id, statistics and medians per reading type.
WITH d AS (
  SELECT min(batch_id) AS batch_id, sensor_id, timestamp, reading_type, value,
         battery_level, fw_version, msg_seq, rssi
  FROM sensor_readings
  GROUP BY sensor_id, timestamp, reading_type, value, battery_level, fw_version, msg_seq, rssi
),
c AS (
  SELECT * FROM d
  WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL AND reading_type IS NOT NULL
    AND value IS NOT NULL AND NOT isnan(value)
),
s AS (
  SELECT reading_type, avg(value) AS m, stddev_pop(value) AS sd, median(value) AS med
  FROM c GROUP BY reading_type
),
z AS (
  SELECT c.*, s.med,
    CASE WHEN s.sd IS NULL OR isnan(s.sd) OR s.sd = 0 THEN 0.0 ELSE abs(c.value - s.m) / s.sd END AS zscore
  FROM c JOIN s USING (reading_type)
)
SELECT batch_id, sensor_id, timestamp, reading_type,
  CASE WHEN zscore > 3 THEN med ELSE value END AS value,
  battery_level, fw_version, msg_seq, rssi, zscore > 3 AS is_outlier
FROM z
