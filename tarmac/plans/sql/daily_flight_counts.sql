-- Arrivals, departures and incomplete movements per US Eastern date of the movement's first event.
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
, bounds AS (
    SELECT flight_id, movement_start, min(event_timestamp) AS t0, max(event_timestamp) AS t1
    FROM moves GROUP BY flight_id, movement_start
), ends AS (
    SELECT m.flight_id, m.movement_start,
        CASE WHEN count(DISTINCT CASE WHEN m.event_timestamp = b.t0 THEN m.stage END) = 1
             THEN min(CASE WHEN m.event_timestamp = b.t0 THEN m.stage END) END AS first_stage,
        CASE WHEN count(DISTINCT CASE WHEN m.event_timestamp = b.t1 THEN m.stage END) = 1
             THEN min(CASE WHEN m.event_timestamp = b.t1 THEN m.stage END) END AS last_stage
    FROM moves m JOIN bounds b ON m.flight_id = b.flight_id AND m.movement_start = b.movement_start
    GROUP BY m.flight_id, m.movement_start
)
SELECT CAST(timezone('America/New_York', movement_start) AS DATE) AS local_date,
    count(*) FILTER (WHERE first_stage = 'Runway' AND last_stage = 'Gate') AS arrivals,
    count(*) FILTER (WHERE first_stage = 'Gate' AND last_stage = 'Runway') AS departures,
    count(*) FILTER (WHERE NOT (coalesce(first_stage = 'Runway' AND last_stage = 'Gate', false)
                             OR coalesce(first_stage = 'Gate' AND last_stage = 'Runway', false))) AS incomplete
FROM ends
GROUP BY ALL
