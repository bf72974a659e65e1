-- Longest stretches of hours in which a feed brought no usable response.
WITH responses AS (
    SELECT *, date_trunc('hour', requested_at) AS hour,
        coalesce(http_status = 204 OR http_status = 200 AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' END, false) AS usable
    FROM feed_responses
), grid AS (
    SELECT feed, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM responses GROUP BY feed
), open_hours AS (
    SELECT feed, hour, epoch(hour) / 3600 - row_number() OVER (PARTITION BY feed ORDER BY hour) AS stretch
    FROM grid g WHERE NOT EXISTS (SELECT 1 FROM responses r WHERE r.feed = g.feed AND r.hour = g.hour AND r.usable)
)
SELECT o.feed, min(o.hour) AS from_hour, max(o.hour) AS to_hour, count(DISTINCT o.hour) AS hours, count(r.response_id) AS attempts,
    max_by(r.http_status, (r.requested_at, r.response_id)) AS last_status
FROM open_hours o LEFT JOIN responses r ON r.feed = o.feed AND r.hour = o.hour
GROUP BY o.feed, o.stretch
