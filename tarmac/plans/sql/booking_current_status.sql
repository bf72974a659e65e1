-- One current row per booking: the latest received version, ties to the greatest values (nulls lowest).
WITH ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY booking_id ORDER BY received_at DESC, status DESC NULLS LAST,
                           entry_time DESC NULLS LAST, lot_id DESC NULLS LAST, vendor DESC NULLS LAST) AS rn
    FROM vendor_bookings
), spans AS (
    SELECT booking_id, min(received_at) AS first_received, max(received_at) AS last_received
    FROM vendor_bookings GROUP BY booking_id
), versions AS (
    SELECT booking_id, count(*)::BIGINT AS versions
    FROM (SELECT DISTINCT booking_id, vendor, lot_id, entry_time, status FROM vendor_bookings)
    GROUP BY booking_id
)
SELECT r.booking_id, r.vendor, r.lot_id,
    CASE WHEN regexp_full_match(trim(r.entry_time), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
         THEN try_cast(regexp_replace(trim(r.entry_time), '(\.\d{6})\d+', '\1')
              || CASE WHEN regexp_matches(trim(r.entry_time), '(Z|[+-]\d{2}:\d{2})$') THEN '' ELSE 'Z' END AS TIMESTAMPTZ)
    END AS entry_time,
    r.status, s.first_received, s.last_received, v.versions
FROM ranked r JOIN spans s USING (booking_id) JOIN versions v USING (booking_id)
WHERE r.rn = 1
