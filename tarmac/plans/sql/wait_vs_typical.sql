-- Hourly passenger-weighted mean waits of known checkpoints against their typical wait.
WITH records AS (
    SELECT DISTINCT terminal, checkpoint, lane_id, wait_time_minutes, passenger_throughput, "timestamp"
    FROM checkpoint_metrics
), timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim("timestamp"), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
             THEN try_cast(regexp_replace(trim("timestamp"), '(\.\d{6})\d+', '\1')
                  || CASE WHEN regexp_matches(trim("timestamp"), '(Z|[+-]\d{2}:\d{2})$') THEN '' ELSE 'Z' END AS TIMESTAMPTZ)
        END AS ts
    FROM records
), load AS (
    SELECT terminal, checkpoint, date_trunc('hour', ts) AS hour,
        sum(CASE WHEN wait_time_minutes IS NOT NULL THEN wait_time_minutes * passenger_throughput END)::DOUBLE
            / nullif(sum(CASE WHEN wait_time_minutes IS NOT NULL THEN passenger_throughput END), 0) AS mean_wait
    FROM timed
    WHERE ts IS NOT NULL
    GROUP BY terminal, checkpoint, date_trunc('hour', ts)
)
SELECT l.terminal, l.checkpoint, l.hour, l.mean_wait,
    c.typical_wait_time_minutes AS typical,
    l.mean_wait - c.typical_wait_time_minutes AS excess,
    l.mean_wait / nullif(c.typical_wait_time_minutes, 0) AS ratio,
    l.mean_wait / nullif(c.typical_wait_time_minutes, 0) >= 1.5 AS over
FROM load l JOIN checkpoints c ON l.checkpoint = c.id
