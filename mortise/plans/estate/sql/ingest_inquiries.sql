WITH documents AS ({{judged_documents}}),
inquiries AS (FROM documents WHERE target = 'inquiries')
SELECT request_id, outcome, property_id, text['email'] AS email, text['status'] AS status,
    created_at
FROM inquiries WHERE sound
UNION ALL BY NAME
SELECT request_id, outcome FROM inquiries WHERE NOT sound
