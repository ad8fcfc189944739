-- Transformed rows calibrated with the extended preset.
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
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(timestamp,
      '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
      THEN try_cast(timestamp AS TIMESTAMPTZ) END AS utc
  FROM cleaned
),
good AS (
  SELECT * FROM parsed
  WHERE batch_id NOT IN (SELECT batch_id FROM parsed WHERE utc IS NULL)
),
rules_active AS (SELECT DISTINCT reading_type, multiplier, offset_value, range_low, range_high
                 FROM calibration_rules WHERE preset = 'active'),
enriched AS (
  SELECT g.batch_id, g.sensor_id, g.utc AS timestamp, g.reading_type, g.value, g.battery_level,
    g.fw_version, g.msg_seq, g.rssi, g.is_outlier,
    substring(g.timestamp, 1, 10)::DATE AS date,
    avg(g.value) OVER (PARTITION BY g.batch_id, substring(g.timestamp, 1, 10)::DATE, g.sensor_id, g.reading_type) AS daily_avg_value,
    avg(g.value) OVER (PARTITION BY g.batch_id, g.sensor_id, g.reading_type
                       ORDER BY g.utc, g.value, g.battery_level NULLS LAST, g.msg_seq NULLS LAST, g.rssi NULLS LAST, g.fw_version NULLS LAST
                       ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS "7d_rolling_avg",
    g.value * coalesce(r.multiplier, 1.0) + coalesce(r.offset_value, 0.0) AS normalized_value,
    strftime(g.utc, '%Y-%m-%dT%H:%M:%S') || '+0000' AS timestamp_iso
  FROM good g LEFT JOIN rules_active r ON g.reading_type = r.reading_type
),
ext AS (SELECT DISTINCT reading_type, multiplier, offset_value FROM calibration_rules WHERE preset = 'extended')
SELECT e.batch_id, e.sensor_id, e.timestamp, e.reading_type, e.msg_seq, e.value,
  e.value * coalesce(x.multiplier, 1.0) + coalesce(x.offset_value, 0.0) AS normalized_extended
FROM enriched e LEFT JOIN ext x ON e.reading_type = x.reading_type
