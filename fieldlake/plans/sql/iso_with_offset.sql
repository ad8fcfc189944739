-- Each parsable timestamp text shown at the fixed offset +05:30.
WITH t AS (SELECT DISTINCT timestamp AS ts_text FROM sensor_readings WHERE timestamp IS NOT NULL),
p AS (SELECT ts_text, CASE WHEN regexp_full_match(ts_text,
      '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
      THEN try_cast(ts_text AS TIMESTAMPTZ) END AS utc FROM t)
SELECT ts_text, strftime(utc + INTERVAL 330 MINUTE, '%Y-%m-%dT%H:%M:%S') || '+0530' AS local_iso FROM p WHERE utc IS NOT NULL
