-- The sound appointments in the period that the schedules show.
WITH documents AS ({{judged_documents}})
SELECT request_id, property_id, agent_id, scheduled_at, text['attendee_name'] AS attendee_name
FROM documents
WHERE target = 'appointments' AND sound
    AND scheduled_at >= TIMESTAMPTZ '2025-08-01 00:00:00+00'
    AND scheduled_at < TIMESTAMPTZ '2025-10-01 00:00:00+00'
