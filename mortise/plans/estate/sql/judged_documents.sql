-- The INSERT requests for the four collections. A sound one keeps all rules of its own; outcome
-- also takes clashes with earlier sound requests into account.
WITH requests AS ({{parsed_requests}}),
listing_faults AS ({{property_document_violations}}),
inserts AS (
    SELECT *, (kind['created_at'] = 'string instant' AND CASE target
        WHEN 'listings' THEN request_id NOT IN (SELECT request_id FROM listing_faults)
        WHEN 'users' THEN coalesce(kind['_id'], 'string id') = 'string id'
            AND kind['full_name'] LIKE 'string%' AND text['full_name'] <> ''
            AND text['email'] SIMILAR TO '.+@.+\..+\n?'
            AND coalesce(kind['phone'], 'string') LIKE 'string%'
            AND text['role'] IN ('AGENT', 'CLIENT', 'ADMIN')
        WHEN 'inquiries' THEN kind['property_id'] = 'string id'
            AND kind['name'] LIKE 'string%' AND kind['message'] LIKE 'string%'
            AND text['email'] SIMILAR TO '.+@.+\..+\n?'
            AND coalesce(kind['phone'], 'null') SIMILAR TO 'null|string.*'
            AND text['status'] IN ('NEW', 'CONTACTED', 'CLOSED')
        ELSE kind['property_id'] = 'string id' AND kind['agent_id'] = 'string id'
            AND kind['scheduled_at'] = 'string instant' AND kind['attendee_name'] LIKE 'string%'
            AND coalesce(kind['attendee_phone'], 'null') SIMILAR TO 'null|string.*'
            AND coalesce(kind['attendee_email'], 'null') SIMILAR TO 'null|string.*'
    END) IS TRUE AS sound
    FROM requests
    WHERE op = 'INSERT' AND target IN ('users', 'listings', 'inquiries', 'appointments')
)
SELECT *, text['property_id'] AS property_id, text['agent_id'] AS agent_id,
    TRY_CAST(text['created_at'] AS TIMESTAMPTZ) AS created_at,
    TRY_CAST(text['scheduled_at'] AS TIMESTAMPTZ) AS scheduled_at,
    CASE
        WHEN malformed THEN 'malformed'
        WHEN NOT sound THEN 'invalid'
        WHEN target IN ('users', 'listings') AND text['_id'] IS NOT NULL
            AND request_id > min(request_id) OVER (PARTITION BY target, sound, text['_id'])
            OR target = 'users'
            AND request_id > min(request_id) OVER (PARTITION BY target, sound, text['email'])
            THEN 'duplicate'
        ELSE 'accepted'
    END AS outcome
FROM inserts
