WITH documents AS ({{judged_documents}})
SELECT i.request_id AS inquiry_request_id, a.request_id AS appointment_request_id, property_id,
    epoch_ms(a.created_at) - epoch_ms(i.created_at) AS wait_ms
FROM (FROM documents WHERE target = 'inquiries' AND sound) i
    JOIN (FROM documents WHERE target = 'appointments' AND sound) a USING (property_id)
WHERE lower(i.text['email']) = lower(a.text['attendee_email'])
    AND wait_ms BETWEEN 0 AND 72 * 60 * 60 * 1000
