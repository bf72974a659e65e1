-- Mean and sample deviation of each counter's hourly series per UTC hour of week (Monday 0).
WITH rows_ AS (
    SELECT DISTINCT counter_id, terminal, "timestamp", passenger_count
    FROM traffic_history
    WHERE "timestamp" IS NOT NULL
), hours AS (
    SELECT counter_id, date_trunc('hour', "timestamp") AS ds, avg(passenger_count)::DOUBLE AS y
    FROM rows_ GROUP BY counter_id, date_trunc('hour', "timestamp")
)
SELECT counter_id, ((isodow(ds) - 1) * 24 + hour(ds))::INTEGER AS slot,
    count(*) AS hours, avg(y) AS mean, stddev_samp(y) AS std
FROM hours
WHERE y IS NOT NULL
GROUP BY counter_id, slot
