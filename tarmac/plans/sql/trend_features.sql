-- Scaled time over each counter's span and the 25 changepoint hinges max(t - 0.8·j/25, 0) of the hourly series.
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
), scaled AS (
    SELECT g.counter_id, g.ds::TIMESTAMP AS ds,
        CASE WHEN s.last_ds > s.first_ds
             THEN (epoch(g.ds) - epoch(s.first_ds)) / (epoch(s.last_ds) - epoch(s.first_ds))
             ELSE 0.0 END AS t
    FROM grid g JOIN spans s USING (counter_id)
)
SELECT counter_id, ds, t, list_transform(range(1, 26), lambda j: greatest(t - 0.8 * j / 25, 0.0)) AS hinges
FROM scaled
