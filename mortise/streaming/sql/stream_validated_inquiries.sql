WITH documents AS ({{judged_documents}}),
inquiries AS (FROM documents WHERE target = 'inquiries')
SELECT request_id, 'rejected' AS route, if(malformed, '$', concat_ws(',',
    if(kind['created_at'] = 'string instant', NULL, 'created_at'),
    if(text['email'] SIMILAR TO '.+@.+\..+\n?', NULL, 'email'),
    if(kind['message'] LIKE 'string%', NULL, 'message'),
    if(kind['name'] LIKE 'string%', NULL, 'name'),
    if(coalesce(kind['phone'], 'null') SIMILAR TO 'null|string.*', NULL, 'phone'),
    if(kind['property_id'] = 'string id', NULL, 'property_id'),
    if(text['status'] IN ('NEW', 'CONTACTED', 'CLOSED'), NULL, 'status')
)) AS failed
FROM inquiries WHERE NOT sound
UNION ALL BY NAME
SELECT request_id, 'accepted' AS route, property_id, created_at FROM inquiries WHERE sound
