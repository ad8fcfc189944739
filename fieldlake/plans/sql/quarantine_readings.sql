-- Raw readings that are never published, with the first reason that applies.
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, sensor_id, timestamp, reading_type, value, battery_level,
                                            fw_version, msg_seq, rssi) AS copy
  FROM sensor_readings
),
judged AS (
  SELECT * EXCLUDE copy,
    CASE WHEN copy > 1 THEN 'repeat'
      WHEN sensor_id IS NULL OR timestamp IS NULL OR reading_type IS NULL OR value IS NULL OR isnan(value) THEN 'incomplete'
      WHEN NOT regexp_full_match(timestamp,
        '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
        OR try_cast(timestamp AS TIMESTAMPTZ) IS NULL THEN 'bad_timestamp' END AS reason
  FROM numbered
),
bad AS (SELECT DISTINCT batch_id FROM judged WHERE reason = 'bad_timestamp')
SELECT * REPLACE (coalesce(reason, 'bad_batch') AS reason) FROM judged
WHERE reason IS NOT NULL OR batch_id IN (SELECT batch_id FROM bad)
