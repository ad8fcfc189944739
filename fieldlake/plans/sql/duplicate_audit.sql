-- Per batch: raw rows, distinct rows and exact repeats.
WITH r AS (SELECT batch_id, count(*) AS raw_rows FROM sensor_readings GROUP BY batch_id),
d AS (SELECT batch_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM sensor_readings) GROUP BY batch_id)
SELECT batch_id, raw_rows::BIGINT AS raw_rows, distinct_rows::BIGINT AS distinct_rows,
  (raw_rows - distinct_rows)::BIGINT AS repeated_rows
FROM r JOIN d USING (batch_id)
