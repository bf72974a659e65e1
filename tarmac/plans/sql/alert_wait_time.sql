-- One alert per distinct checkpoint reading (ignoring landing time) whose wait reaches 30 minutes.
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
)
SELECT terminal, checkpoint, lane_id, ts, 'wait_time' AS rule, wait_time_minutes AS observed,
    30::BIGINT AS threshold, passenger_throughput
FROM timed
WHERE ts IS NOT NULL AND wait_time_minutes >= 30
