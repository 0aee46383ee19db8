WITH requests AS ({{parsed_requests}}),
documents AS (
    SELECT target, payload FROM requests
    WHERE op = 'INSERT' AND NOT malformed
        AND target IN ('users', 'listings', 'inquiries', 'appointments')
)
SELECT target AS collection, key AS field,
    CASE WHEN type LIKE '%BIGINT' THEN 'integer' WHEN type = 'VARCHAR' THEN 'string'
        ELSE lower(type) END AS json_type,
    count(*) AS n_documents
FROM documents, json_each(payload)
GROUP BY ALL
