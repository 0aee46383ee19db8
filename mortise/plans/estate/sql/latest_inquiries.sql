WITH documents AS ({{judged_documents}})
SELECT property_id,
    row_number() OVER (PARTITION BY property_id ORDER BY created_at DESC, request_id)::INTEGER
        AS position,
    request_id, created_at, text['name'] AS name, text['email'] AS email, text['status'] AS status
FROM documents
WHERE target = 'inquiries' AND sound
QUALIFY position <= 3
