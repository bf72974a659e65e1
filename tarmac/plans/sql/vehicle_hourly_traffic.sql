-- Distinct vehicles per cargo lot and UTC hour of entry, split into drop-offs and pick-ups.
WITH timed AS (
    SELECT booking_id, lot_id, lower(trim(status)) AS kind,
        CASE WHEN regexp_full_match(trim(entry_time), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
             THEN try_cast(regexp_replace(trim(entry_time), '(\.\d{6})\d+', '\1')
                  || CASE WHEN regexp_matches(trim(entry_time), '(Z|[+-]\d{2}:\d{2})$') THEN '' ELSE 'Z' END AS TIMESTAMPTZ)
        END AS ts
    FROM vendor_bookings
)
SELECT lot_id, date_trunc('hour', ts) AS hour,
    count(DISTINCT booking_id) AS vehicles,
    count(DISTINCT CASE WHEN kind = 'dropped_goods' THEN booking_id END) AS drop_offs,
    count(DISTINCT CASE WHEN kind = 'pickup_courier' THEN booking_id END) AS pick_ups
FROM timed
WHERE ts IS NOT NULL AND kind IN ('dropped_goods', 'pickup_courier')
GROUP BY lot_id, date_trunc('hour', ts)
