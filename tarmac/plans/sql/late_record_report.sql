-- Records per feed and UTC event date, and how many landed more than two hours after the event.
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
)
SELECT feed, CAST(ts AS DATE) AS event_date,
    count(*) AS records,
    count(CASE WHEN epoch_us(received_at) - epoch_us(ts) > 2 * 3600000000 THEN 1 END) AS late_records,
    max((epoch_us(received_at) - epoch_us(ts)) / 3600000000.0) AS max_lateness_hours
FROM timed
GROUP BY feed, CAST(ts AS DATE)
