-- Hourly readings expected, present and missing per lane between its first and last reading.
WITH timed AS (
    SELECT lane_id,
        CASE WHEN regexp_full_match(trim("timestamp"), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
             THEN try_cast(regexp_replace(trim("timestamp"), '(\.\d{6})\d+', '\1')
                  || CASE WHEN regexp_matches(trim("timestamp"), '(Z|[+-]\d{2}:\d{2})$') THEN '' ELSE 'Z' END AS TIMESTAMPTZ)
        END AS ts
    FROM checkpoint_metrics
), lanes AS (
    SELECT lane_id,
        min(date_trunc('hour', ts)) AS first_hour,
        max(date_trunc('hour', ts)) AS last_hour,
        count(ts) AS readings,
        count(DISTINCT date_trunc('hour', ts)) AS present
    FROM timed
    GROUP BY lane_id
), measured AS (
    SELECT lane_id, first_hour, last_hour, readings,
        ((epoch_us(last_hour) - epoch_us(first_hour)) // 3600000000 + 1)::BIGINT AS expected_hours,
        CASE WHEN first_hour IS NOT NULL THEN present END::BIGINT AS present_hours
    FROM lanes
)
SELECT lane_id, first_hour, last_hour, readings, expected_hours, present_hours,
    expected_hours - present_hours AS missing_hours,
    present_hours::DOUBLE / expected_hours AS completeness
FROM measured
