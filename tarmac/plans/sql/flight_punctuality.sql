-- Delays per service date, terminal and direction, from the tracked time nearest to each flight's plan.
WITH events AS (
    SELECT DISTINCT flight_id, status,
        CASE WHEN regexp_full_match(trim("timestamp"), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
             THEN try_cast(regexp_replace(trim("timestamp"), '(\.\d{6})\d+', '\1')
                  || CASE WHEN regexp_matches(trim("timestamp"), '(Z|[+-]\d{2}:\d{2})$') THEN '' ELSE 'Z' END AS TIMESTAMPTZ)
        END AS event_timestamp
    FROM flight_movements
), staged AS (
    SELECT *,
        CASE WHEN lower(trim(status)) = 'runway' THEN 'Runway'
             WHEN lower(trim(status)) = 'hardstand' THEN 'Hardstand'
             WHEN starts_with(lower(trim(status)), 'terminal_gate_') THEN 'Gate' END AS stage
    FROM events
    WHERE flight_id IS NOT NULL AND event_timestamp IS NOT NULL
), near AS (
    SELECT s.schedule_id, s.service_date, s.terminal, s.direction,
        (epoch_us(e.event_timestamp) - epoch_us(s.scheduled_time)) / 60000000.0 AS delay,
        row_number() OVER (PARTITION BY s.schedule_id
            ORDER BY abs(epoch_us(e.event_timestamp) - epoch_us(s.scheduled_time)), e.event_timestamp) AS place
    FROM flight_schedule s LEFT JOIN staged e ON e.flight_id = s.flight_id
        AND e.stage = CASE s.direction WHEN 'arrival' THEN 'Runway' WHEN 'departure' THEN 'Gate' END
        AND abs(epoch_us(e.event_timestamp) - epoch_us(s.scheduled_time)) <= 6 * 3600000000
    WHERE s.status <> 'cancelled'
)
SELECT service_date, terminal, direction, count(*) AS flights, count(delay) AS tracked,
    avg(delay) AS mean_delay, median(delay) AS median_delay, max(delay) AS max_delay
FROM near WHERE place = 1
GROUP BY service_date, terminal, direction
