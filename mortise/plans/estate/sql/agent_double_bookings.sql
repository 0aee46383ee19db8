WITH documents AS ({{judged_documents}}),
viewings AS (
    SELECT request_id, agent_id, scheduled_at FROM documents WHERE target = 'appointments' AND sound
)
SELECT a.request_id, a.agent_id, a.scheduled_at, count(*) AS n_clashes
FROM viewings a JOIN viewings b ON a.agent_id = b.agent_id AND a.request_id <> b.request_id
WHERE abs(epoch_ms(a.scheduled_at) - epoch_ms(b.scheduled_at)) < 60 * 60 * 1000
GROUP BY ALL
