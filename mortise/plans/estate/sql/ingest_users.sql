WITH documents AS ({{judged_documents}}),
users AS (FROM documents WHERE target = 'users')
SELECT request_id, outcome, text['full_name'] AS full_name, text['email'] AS email,
    text['role'] AS role, created_at
FROM users WHERE outcome = 'accepted'
UNION ALL BY NAME
SELECT request_id, outcome FROM users WHERE outcome <> 'accepted'
