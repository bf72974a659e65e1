-- Silver security metrics: every input row copied as sent, the feed time read as an instant, run clock added.
SELECT terminal, checkpoint, lane_id, wait_time_minutes, passenger_throughput,
    CASE WHEN regexp_full_match(trim("timestamp"), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
         THEN try_cast(regexp_replace(trim("timestamp"), '(\.\d{6})\d+', '\1')
              || CASE WHEN regexp_matches(trim("timestamp"), '(Z|[+-]\d{2}:\d{2})$') THEN '' ELSE 'Z' END AS TIMESTAMPTZ)
    END AS recorded_timestamp,
    received_at, TIMESTAMPTZ '2026-07-02 00:00:00+00' AS ingestion_timestamp
FROM checkpoint_metrics
