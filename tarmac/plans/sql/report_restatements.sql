-- Checkpoint hours whose passengers differ from what was known two hours after they ended.
WITH timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim("timestamp"), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
             THEN try_cast(regexp_replace(trim("timestamp"), '(\.\d{6})\d+', '\1')
                  || CASE WHEN regexp_matches(trim("timestamp"), '(Z|[+-]\d{2}:\d{2})$') THEN '' ELSE 'Z' END AS TIMESTAMPTZ)
        END AS recorded_timestamp
    FROM checkpoint_metrics
), rows_ AS (
    SELECT lane_id, recorded_timestamp AS time, date_trunc('hour', recorded_timestamp) AS hour, received_at, passenger_throughput AS n,
        received_at <= date_trunc('hour', recorded_timestamp) + INTERVAL 3 HOUR AS in_time
    FROM timed WHERE recorded_timestamp IS NOT NULL
), now_ AS (
    SELECT * FROM rows_ QUALIFY row_number() OVER (PARTITION BY lane_id, time ORDER BY received_at DESC, n DESC NULLS LAST) = 1
), then_ AS (
    SELECT * FROM rows_ WHERE in_time QUALIFY row_number() OVER (PARTITION BY lane_id, time ORDER BY received_at DESC, n DESC NULLS LAST) = 1
), hours AS (
    SELECT l.terminal, l.checkpoint, a.hour, sum(b.n)::BIGINT AS published_passengers, sum(a.n)::BIGINT AS current_passengers,
        count(*) FILTER (b.lane_id IS NULL) AS late_readings, count(*) FILTER (b.lane_id IS NOT NULL AND a.n IS DISTINCT FROM b.n) AS corrected_readings
    FROM now_ a JOIN checkpoint_lanes l ON l.lane_id = a.lane_id LEFT JOIN then_ b ON b.lane_id = a.lane_id AND b.time = a.time
    GROUP BY ALL
)
SELECT terminal, checkpoint, hour, published_passengers, current_passengers, current_passengers - published_passengers AS change, late_readings, corrected_readings
FROM hours WHERE published_passengers IS DISTINCT FROM current_passengers
