-- Per counter: newest time, its age in hours at 2026-07-02 00:00 UTC, and whether that is at most 24 hours.
SELECT counter_id, max("timestamp") AS newest,
    (epoch_us(TIMESTAMP '2026-07-02 00:00:00') - epoch_us(max("timestamp"))) / 3600000000.0 AS age_hours,
    coalesce((epoch_us(TIMESTAMP '2026-07-02 00:00:00') - epoch_us(max("timestamp"))) / 3600000000.0 <= 24, false) AS is_fresh
FROM traffic_history
GROUP BY counter_id
