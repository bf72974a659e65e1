-- The history with its time as ds and its metric as y, otherwise unchanged.
SELECT counter_id, terminal, "timestamp" AS ds, passenger_count AS y
FROM traffic_history
