-- Reading type spellings no rule matches, with the rule type matching after trim and lower-case.
WITH t AS (
  SELECT reading_type, count(*)::BIGINT AS rows, count(DISTINCT sensor_id)::BIGINT AS sensors
  FROM sensor_readings WHERE reading_type IS NOT NULL GROUP BY reading_type
),
rt AS (SELECT DISTINCT reading_type FROM calibration_rules)
SELECT t.reading_type, t.rows, t.sensors, rt2.reading_type AS near_match
FROM t
LEFT JOIN rt AS rt2 ON lower(trim(t.reading_type)) = rt2.reading_type
WHERE t.reading_type NOT IN (SELECT reading_type FROM rt)
