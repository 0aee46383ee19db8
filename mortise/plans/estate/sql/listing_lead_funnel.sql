WITH documents AS ({{judged_documents}}),
inquiries AS (
    SELECT property_id, created_at, lower(text['email']) AS person, text['status'] = 'NEW' AS is_new
    FROM documents WHERE target = 'inquiries' AND sound
),
viewings AS (
    SELECT property_id, created_at, lower(text['attendee_email']) AS person
    FROM documents WHERE target = 'appointments' AND sound
)
SELECT _id, agent_id,
    (SELECT count(*) FROM inquiries WHERE property_id = _id) AS n_inquiries,
    (SELECT count(*) FROM inquiries WHERE property_id = _id AND is_new) AS n_new,
    (SELECT count(DISTINCT person) FROM inquiries WHERE property_id = _id) AS n_inquirers,
    (SELECT count(*) FROM viewings WHERE property_id = _id) AS n_viewings,
    (SELECT count(DISTINCT person) FROM inquiries i JOIN viewings v USING (property_id, person)
        WHERE property_id = _id AND v.created_at >= i.created_at) AS n_booked
FROM listings
