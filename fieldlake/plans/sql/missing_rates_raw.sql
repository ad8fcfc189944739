-- Per stored reading type: rows and percentages missing a value or a battery level.
SELECT reading_type, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE value IS NULL OR isnan(value)) * 100.0 / count(*) AS pct_missing_value,
  count(*) FILTER (WHERE battery_level IS NULL OR isnan(battery_level)) * 100.0 / count(*) AS pct_missing_battery
FROM sensor_readings GROUP BY reading_type
