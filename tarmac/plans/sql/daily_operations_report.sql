-- The daily picture per terminal on US Eastern dates; a day known to one source only is there too.
WITH timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim("timestamp"), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
             THEN try_cast(regexp_replace(trim("timestamp"), '(\.\d{6})\d+', '\1')
                  || CASE WHEN regexp_matches(trim("timestamp"), '(Z|[+-]\d{2}:\d{2})$') THEN '' ELSE 'Z' END AS TIMESTAMPTZ)
        END AS recorded_timestamp
    FROM checkpoint_metrics
), readings AS (
    SELECT * FROM timed WHERE recorded_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY terminal, checkpoint, lane_id, recorded_timestamp
                               ORDER BY received_at DESC, passenger_throughput DESC NULLS LAST, wait_time_minutes DESC NULLS LAST) = 1
), waits AS (
    SELECT t.id, (recorded_timestamp AT TIME ZONE 'America/New_York')::DATE AS day, avg(wait_time_minutes) AS mean_wait, count(*) FILTER (wait_time_minutes >= 30) AS long_waits
    FROM readings r JOIN terminals t ON lower(trim(r.terminal)) = lower(t.id) GROUP BY ALL
), flights AS (
    SELECT t.id, (scheduled_time AT TIME ZONE 'America/New_York')::DATE AS day,
        count(*) FILTER (status <> 'cancelled' AND direction = 'arrival') AS arrivals, count(*) FILTER (status <> 'cancelled' AND direction = 'departure') AS departures,
        count(*) FILTER (status = 'cancelled') AS cancelled, sum(seats) FILTER (status <> 'cancelled')::BIGINT AS seats
    FROM flight_schedule f JOIN terminals t ON lower(trim(f.terminal)) = lower(t.id) GROUP BY ALL
), counts AS (
    SELECT counter_id, t.id, date_trunc('hour', "timestamp") AT TIME ZONE 'UTC' AS hour, avg(passenger_count) AS y
    FROM (SELECT DISTINCT * FROM traffic_history WHERE "timestamp" IS NOT NULL) h JOIN terminals t ON lower(trim(h.terminal)) = lower(t.id) GROUP BY ALL
), hours AS (
    SELECT id, hour, (hour AT TIME ZONE 'America/New_York')::DATE AS day, sum(y) AS y FROM counts GROUP BY ALL
), passengers AS (
    SELECT id, day, sum(y) AS passengers, arg_max(hour, (y, -epoch(hour))) FILTER (y IS NOT NULL) AS peak_hour FROM hours GROUP BY ALL
), days AS (
    SELECT id, day FROM waits UNION SELECT id, day FROM flights UNION SELECT id, day FROM passengers
)
SELECT d.id AS terminal, d.day AS local_date, t.name, coalesce(arrivals, 0) AS arrivals, coalesce(departures, 0) AS departures, coalesce(cancelled, 0) AS cancelled,
    seats, passengers, peak_hour, mean_wait, coalesce(long_waits, 0) AS long_waits
FROM days d JOIN terminals t USING (id) LEFT JOIN flights USING (id, day) LEFT JOIN passengers USING (id, day) LEFT JOIN waits USING (id, day)
