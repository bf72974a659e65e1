-- Silver flight movements: every input row, the feed time text read as an instant, stamped with the run clock.
SELECT flight_id, vehicle_id, status,
    CASE WHEN regexp_full_match(trim("timestamp"), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
         THEN try_cast(regexp_replace(trim("timestamp"), '(\.\d{6})\d+', '\1')
              || CASE WHEN regexp_matches(trim("timestamp"), '(Z|[+-]\d{2}:\d{2})$') THEN '' ELSE 'Z' END AS TIMESTAMPTZ)
    END AS event_timestamp,
    received_at, TIMESTAMPTZ '2026-07-02 00:00:00+00' AS ingestion_timestamp
FROM flight_movements
