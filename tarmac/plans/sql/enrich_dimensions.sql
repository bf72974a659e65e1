-- Every checkpoint reading with its terminal and checkpoint attributes; unknown ids kept and flagged.
SELECT m.terminal, m.checkpoint, m.lane_id, m.wait_time_minutes, m.passenger_throughput,
    CASE WHEN regexp_full_match(trim(m."timestamp"), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
         THEN try_cast(regexp_replace(trim(m."timestamp"), '(\.\d{6})\d+', '\1')
              || CASE WHEN regexp_matches(trim(m."timestamp"), '(Z|[+-]\d{2}:\d{2})$') THEN '' ELSE 'Z' END AS TIMESTAMPTZ)
    END AS recorded_timestamp,
    t.name AS terminal_name, t.total_gates,
    c.type AS checkpoint_type, c.typical_wait_time_minutes,
    t.id IS NOT NULL AS known_terminal,
    c.id IS NOT NULL AS known_checkpoint
FROM checkpoint_metrics m
LEFT JOIN terminals t ON m.terminal = t.id
LEFT JOIN checkpoints c ON m.checkpoint = c.id
