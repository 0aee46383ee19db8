WITH documents AS ({{judged_documents}})
SELECT request_id, property_id, l.agent_id, d.created_at + INTERVAL 72 HOUR AS scheduled_at,
    text['name'] AS attendee_name, text['email'] AS attendee_email, text['phone'] AS attendee_phone
FROM documents d JOIN listings l ON l._id = property_id
WHERE target = 'inquiries' AND sound AND text['status'] = 'NEW' AND l.agent_id IS NOT NULL
