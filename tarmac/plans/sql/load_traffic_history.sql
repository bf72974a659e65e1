-- Warehouse history from 2025-01-01 00:00 (inclusive) on, with the series key, time and metric.
SELECT counter_id, "timestamp", passenger_count
FROM traffic_history
WHERE "timestamp" >= TIMESTAMP '2025-01-01 00:00:00'
