-- Planned flights per service date and direction against movements starting within six hours of the plan.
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
), gaps AS (
    SELECT *, lag(event_timestamp) OVER (PARTITION BY flight_id ORDER BY event_timestamp, status) AS prev
    FROM staged
    WHERE stage IS NOT NULL
), moves AS (
    SELECT flight_id, status, event_timestamp, stage,
        max(CASE WHEN prev IS NULL OR epoch_us(event_timestamp) - epoch_us(prev) > 6 * 3600000000 THEN event_timestamp END)
            OVER (PARTITION BY flight_id ORDER BY event_timestamp, status ROWS UNBOUNDED PRECEDING) AS movement_start
    FROM gaps
), stages AS (
    SELECT flight_id, movement_start, event_timestamp, status, stage,
        CASE WHEN stage = 'Gate' THEN upper(substr(trim(status), 15)) END AS gate,
        lead(stage) OVER w AS next_stage,
        (epoch_us(lead(event_timestamp) OVER w) - epoch_us(event_timestamp)) / 60000000.0 AS minutes_to_next
    FROM moves
    WINDOW w AS (PARTITION BY flight_id, movement_start ORDER BY event_timestamp, status)
)
, starts AS (
    SELECT DISTINCT flight_id, movement_start FROM moves
), seen AS (
    SELECT DISTINCT s.schedule_id
    FROM flight_schedule s JOIN starts m ON s.flight_id = m.flight_id
        AND abs(epoch_us(s.scheduled_time) - epoch_us(m.movement_start)) <= 6 * 3600000000
    WHERE s.status <> 'cancelled'
)
SELECT s.service_date, s.direction,
    count(*) FILTER (WHERE s.status <> 'cancelled') AS scheduled,
    count(*) FILTER (WHERE s.status = 'cancelled') AS cancelled,
    count(seen.schedule_id) FILTER (WHERE s.status <> 'cancelled') AS seen,
    count(*) FILTER (WHERE s.status <> 'cancelled') - count(seen.schedule_id) FILTER (WHERE s.status <> 'cancelled') AS missing,
    coalesce(sum(s.seats) FILTER (WHERE s.status <> 'cancelled'), 0)::BIGINT AS seats
FROM flight_schedule s LEFT JOIN seen ON seen.schedule_id = s.schedule_id
GROUP BY s.service_date, s.direction
