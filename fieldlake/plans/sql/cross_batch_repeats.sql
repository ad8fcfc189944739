-- Readings (rows equal apart from the batch) present in two or more batches.
SELECT sensor_id, timestamp, reading_type, value, msg_seq,
  count(DISTINCT batch_id)::BIGINT AS batches, count(*)::BIGINT AS copies,
  min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM sensor_readings
GROUP BY sensor_id, timestamp, reading_type, value, battery_level, fw_version, msg_seq, rssi
HAVING count(DISTINCT batch_id) >= 2
