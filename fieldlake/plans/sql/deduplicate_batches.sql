-- Raw readings with exact repeats inside a batch collapsed to one row.
SELECT DISTINCT * FROM sensor_readings
