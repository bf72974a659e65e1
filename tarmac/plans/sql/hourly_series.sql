-- Gap-free hourly series per counter: mean of the distinct rows' counts in each hour, gaps as null.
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
)
SELECT g.counter_id, g.ds::TIMESTAMP AS ds, h.y, coalesce(h.n, 0) AS rows
FROM grid g LEFT JOIN hours h ON h.counter_id = g.counter_id AND h.ds = g.ds
