-- Share of each sensor's cleaned rows without a battery level.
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
cleaned AS (
  SELECT c.batch_id, c.sensor_id, c.timestamp, c.reading_type,
    CASE WHEN z > 3 THEN s.med ELSE c.value END AS value,
    c.battery_level, c.fw_version, c.msg_seq, c.rssi, z > 3 AS is_outlier
  FROM c JOIN s USING (batch_id, reading_type),
  LATERAL (SELECT CASE WHEN s.sd IS NULL OR isnan(s.sd) OR s.sd = 0 THEN 0.0
                       ELSE abs(c.value - s.m) / s.sd END AS z)
)
SELECT sensor_id, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE battery_level IS NULL OR isnan(battery_level))::BIGINT AS missing_battery,
  count(*) FILTER (WHERE battery_level IS NULL OR isnan(battery_level)) * 100.0 / count(*) AS pct_missing_battery
FROM cleaned GROUP BY sensor_id
