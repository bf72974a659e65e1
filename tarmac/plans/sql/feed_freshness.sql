-- Per feed: newest readable event, newest landing, and the event age at 2026-07-02 00:00 UTC.
WITH feeds AS (
    SELECT 'movements' AS feed, "timestamp" AS raw, received_at FROM flight_movements
    UNION ALL SELECT 'bookings', entry_time, received_at FROM vendor_bookings
    UNION ALL SELECT 'checkpoints', "timestamp", received_at FROM checkpoint_metrics
), timed AS (
    SELECT feed, received_at,
        CASE WHEN regexp_full_match(trim(raw), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
             THEN try_cast(regexp_replace(trim(raw), '(\.\d{6})\d+', '\1')
                  || CASE WHEN regexp_matches(trim(raw), '(Z|[+-]\d{2}:\d{2})$') THEN '' ELSE 'Z' END AS TIMESTAMPTZ)
        END AS ts
    FROM feeds
), newest AS (
    SELECT feed, max(ts) AS newest_event, max(received_at) AS newest_received
    FROM timed GROUP BY feed
)
SELECT feed, newest_event, newest_received,
    (epoch_us(TIMESTAMPTZ '2026-07-02 00:00:00+00') - epoch_us(newest_event)) / 3600000000.0 AS event_age_hours,
    coalesce((epoch_us(TIMESTAMPTZ '2026-07-02 00:00:00+00') - epoch_us(newest_event)) / 3600000000.0 <= 24, false) AS is_fresh
FROM newest
