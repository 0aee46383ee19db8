WITH documents AS ({{judged_documents}}),
known AS (
    SELECT target, text['_id'] AS _id, agent_id, property_id FROM documents WHERE sound
    UNION ALL
    SELECT 'listings', _id, agent_id, NULL FROM listings
),
pointers AS (
    SELECT target || '.agent_id' AS reference, agent_id AS missing_id, 'users' AS owner
    FROM known WHERE target IN ('listings', 'appointments')
    UNION ALL
    SELECT target || '.property_id', property_id, 'listings'
    FROM known WHERE target IN ('inquiries', 'appointments')
)
SELECT reference, missing_id, count(*) AS n_documents
FROM pointers ANTI JOIN known ON target = owner AND _id = missing_id
WHERE missing_id IS NOT NULL
GROUP BY ALL
