-- Feed rows whose event time is missing or unreadable, with the reason.
WITH feeds AS (
    SELECT 'movements' AS feed, flight_id AS record_key, "timestamp" AS raw_time, received_at FROM flight_movements
    UNION ALL SELECT 'bookings', booking_id, entry_time, received_at FROM vendor_bookings
    UNION ALL SELECT 'checkpoints', lane_id, "timestamp", received_at FROM checkpoint_metrics
), timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(raw_time), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
             THEN try_cast(regexp_replace(trim(raw_time), '(\.\d{6})\d+', '\1')
                  || CASE WHEN regexp_matches(trim(raw_time), '(Z|[+-]\d{2}:\d{2})$') THEN '' ELSE 'Z' END AS TIMESTAMPTZ)
        END AS ts
    FROM feeds
)
SELECT feed, record_key, raw_time,
    CASE WHEN raw_time IS NULL OR trim(raw_time) = '' THEN 'missing_time' ELSE 'bad_time' END AS reason,
    received_at
FROM timed
WHERE ts IS NULL
