-- Feed terminal and checkpoint values (null included) that the dimensions lack, with counts and landing span.
SELECT 'terminal' AS column_name, m.terminal AS value, count(*) AS rows,
    min(m.received_at) AS first_received, max(m.received_at) AS last_received
FROM checkpoint_metrics m LEFT JOIN terminals t ON m.terminal = t.id
WHERE t.id IS NULL
GROUP BY m.terminal
UNION ALL
SELECT 'checkpoint', m.checkpoint, count(*), min(m.received_at), max(m.received_at)
FROM checkpoint_metrics m LEFT JOIN checkpoints c ON m.checkpoint = c.id
WHERE c.id IS NULL
GROUP BY m.checkpoint
