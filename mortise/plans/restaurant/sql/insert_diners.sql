WITH requests AS ({{parsed_requests}}),
inserts AS (FROM requests WHERE target = 'diners' AND op = 'INSERT'),
stored AS (
    SELECT request_id,
        (SELECT coalesce(max(id), 0) FROM diners) + row_number() OVER (ORDER BY request_id) AS id,
        text['name'] AS name, text['phone'] AS phone, text['email'] AS email,
        coalesce(text['created_at']::TIMESTAMPTZ, sent_at) AS created_at
    FROM inserts
    WHERE kind['name'] LIKE 'string%' AND length(text['name']) <= 200
        AND kind['phone'] LIKE 'string%' AND length(text['phone']) <= 20
        AND (coalesce(kind['email'], 'null') = 'null'
            OR kind['email'] LIKE 'string%' AND length(text['email']) <= 255)
        AND coalesce(kind['created_at'] = 'string instant', true)
)
SELECT request_id, id IS NOT NULL AS accepted, id, name, phone, email, created_at
FROM inserts LEFT JOIN stored USING (request_id)
