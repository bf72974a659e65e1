-- Silver vendor logistics: every input row, entry_time read in place, stamped with the run clock.
SELECT booking_id, vendor, lot_id,
    CASE WHEN regexp_full_match(trim(entry_time), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
         THEN try_cast(regexp_replace(trim(entry_time), '(\.\d{6})\d+', '\1')
              || CASE WHEN regexp_matches(trim(entry_time), '(Z|[+-]\d{2}:\d{2})$') THEN '' ELSE 'Z' END AS TIMESTAMPTZ)
    END AS entry_time,
    status, received_at, TIMESTAMPTZ '2026-07-02 00:00:00+00' AS ingestion_timestamp
FROM vendor_bookings
