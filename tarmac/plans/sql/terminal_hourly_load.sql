-- Passengers and longest wait per feed terminal and UTC hour, with the terminal's attributes.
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
    SELECT terminal, date_trunc('hour', ts) AS hour,
        coalesce(sum(passenger_throughput), 0)::BIGINT AS passengers,
        max(wait_time_minutes) AS max_wait
    FROM timed
    WHERE ts IS NOT NULL
    GROUP BY terminal, date_trunc('hour', ts)
)
SELECT l.terminal, l.hour, l.passengers, l.max_wait, t.name, t.total_gates,
    l.passengers::DOUBLE / nullif(t.total_gates, 0) AS per_gate,
    t.id IS NOT NULL AS known
FROM load l LEFT JOIN terminals t ON l.terminal = t.id
