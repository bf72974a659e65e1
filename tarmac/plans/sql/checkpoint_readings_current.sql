-- One current reading per lane and read time (nulls match nulls): the latest received, ties to the greatest values.
WITH timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim("timestamp"), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
             THEN try_cast(regexp_replace(trim("timestamp"), '(\.\d{6})\d+', '\1')
                  || CASE WHEN regexp_matches(trim("timestamp"), '(Z|[+-]\d{2}:\d{2})$') THEN '' ELSE 'Z' END AS TIMESTAMPTZ)
        END AS recorded_timestamp
    FROM checkpoint_metrics
), kept AS (
    SELECT * FROM timed WHERE recorded_timestamp IS NOT NULL
), ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY terminal, checkpoint, lane_id, recorded_timestamp
                           ORDER BY received_at DESC, passenger_throughput DESC NULLS LAST,
                                    wait_time_minutes DESC NULLS LAST) AS rn
    FROM kept
), versions AS (
    SELECT terminal, checkpoint, lane_id, recorded_timestamp, count(*)::BIGINT AS versions
    FROM (SELECT DISTINCT terminal, checkpoint, lane_id, wait_time_minutes, passenger_throughput, "timestamp",
                 recorded_timestamp FROM kept)
    GROUP BY ALL
)
SELECT r.terminal, r.checkpoint, r.lane_id, r.recorded_timestamp, r.wait_time_minutes, r.passenger_throughput,
    r.received_at AS last_received, v.versions, v.versions > 1 AS corrected
FROM ranked r
JOIN versions v
  ON r.terminal IS NOT DISTINCT FROM v.terminal AND r.checkpoint IS NOT DISTINCT FROM v.checkpoint
 AND r.lane_id IS NOT DISTINCT FROM v.lane_id AND r.recorded_timestamp = v.recorded_timestamp
WHERE r.rn = 1
