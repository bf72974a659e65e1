-- Each counter's last 48 hourly rows against the mean and sample deviation of its earlier rows at the same UTC hour.
WITH rows_ AS (
    SELECT DISTINCT counter_id, terminal, "timestamp", passenger_count
    FROM traffic_history
    WHERE "timestamp" IS NOT NULL
), hours AS (
    SELECT counter_id, date_trunc('hour', "timestamp") AS ds,
        avg(passenger_count)::DOUBLE AS y, count(*) AS n
    FROM rows_ GROUP BY counter_id, date_trunc('hour', "timestamp")
), spans AS (
    SELECT counter_id, min(ds) AS first_ds, max(ds) AS last_ds FROM hours GROUP BY counter_id
), grid AS (
    SELECT counter_id, unnest(generate_series(first_ds, last_ds, INTERVAL 1 HOUR)) AS ds FROM spans
), numbered AS (
    SELECT g.counter_id, g.ds::TIMESTAMP AS ds, h.y,
        row_number() OVER (PARTITION BY g.counter_id ORDER BY g.ds DESC) AS rn
    FROM grid g LEFT JOIN hours h ON h.counter_id = g.counter_id AND h.ds = g.ds
), base AS (
    SELECT counter_id, hour(ds) AS hod, avg(y) AS baseline, stddev_samp(y) AS deviation
    FROM numbered WHERE rn > 48 GROUP BY counter_id, hour(ds)
)
SELECT n.counter_id, n.ds, n.y AS actual, b.baseline, b.deviation, n.y - b.baseline AS diff,
    abs(n.y - b.baseline) <= 1.96 * b.deviation AS within
FROM numbered n LEFT JOIN base b ON b.counter_id = n.counter_id AND b.hod = hour(n.ds)
WHERE n.rn <= 48
