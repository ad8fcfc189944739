-- Raw readings with a sensor, a timestamp, a type and a non-NaN value.
SELECT * FROM sensor_readings
WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL AND reading_type IS NOT NULL
  AND value IS NOT NULL AND NOT isnan(value)
