-- Hourly history with a verdict on every hour, and the typical level in place of counts not kept.
WITH hours AS (
    SELECT counter_id, date_trunc('hour', "timestamp") AS ds, avg(passenger_count)::DOUBLE AS y
    FROM (SELECT DISTINCT * FROM traffic_history WHERE "timestamp" IS NOT NULL) GROUP BY ALL
), grid AS (
    SELECT counter_id, unnest(generate_series(min(ds), max(ds), INTERVAL 1 HOUR)) AS ds FROM hours GROUP BY counter_id
), stats AS (
    SELECT counter_id, avg(y) AS mean, stddev_pop(y) AS deviation FROM hours WHERE y >= 0 GROUP BY counter_id
), judged AS (
    SELECT g.counter_id, g.ds::TIMESTAMP AS ds, h.y,
        CASE WHEN h.y IS NULL THEN 'missing' WHEN h.y < 0 THEN 'negative' WHEN abs(h.y - s.mean) > 3 * s.deviation THEN 'outlier' ELSE 'kept' END AS verdict
    FROM grid g LEFT JOIN hours h USING (counter_id, ds) LEFT JOIN stats s USING (counter_id)
), slots AS (
    SELECT counter_id, isodow(ds) AS day, hour(ds) AS hour, avg(y) AS typical FROM judged WHERE verdict = 'kept' GROUP BY ALL
), overall AS (
    SELECT counter_id, avg(y) AS typical FROM judged WHERE verdict = 'kept' GROUP BY ALL
)
SELECT j.counter_id, j.ds, j.y, j.verdict, CASE WHEN j.verdict = 'kept' THEN j.y ELSE coalesce(s.typical, o.typical) END AS value
FROM judged j
LEFT JOIN slots s ON s.counter_id = j.counter_id AND s.day = isodow(j.ds) AND s.hour = hour(j.ds)
LEFT JOIN overall o ON o.counter_id = j.counter_id
