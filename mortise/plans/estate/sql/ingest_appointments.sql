WITH documents AS ({{judged_documents}}),
appointments AS (FROM documents WHERE target = 'appointments')
SELECT request_id, outcome, property_id, agent_id, scheduled_at,
    text['attendee_email'] AS attendee_email
FROM appointments WHERE sound
UNION ALL BY NAME
SELECT request_id, outcome FROM appointments WHERE NOT sound
