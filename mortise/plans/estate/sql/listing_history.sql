WITH settings AS (
    SELECT _id, NULL AS since, NULL AS request_id, status, price FROM listings
    UNION ALL
    SELECT text['_id'], sent_at, request_id, text['status'], text['price']::DOUBLE
    FROM ({{sound_listing_edits}}) WHERE text['_id'] IN (SELECT _id FROM listings)
),
states AS (
    SELECT _id, since, last_value(status IGNORE NULLS) OVER so_far AS status,
        last_value(price IGNORE NULLS) OVER so_far AS price
    FROM settings
    WINDOW so_far AS (PARTITION BY _id ORDER BY since NULLS FIRST, request_id)
    QUALIFY row_number() OVER (PARTITION BY _id, since ORDER BY request_id DESC) = 1
),
changes AS (
    FROM states
    WINDOW in_time AS (PARTITION BY _id ORDER BY since NULLS FIRST)
    QUALIFY since IS NULL OR status IS DISTINCT FROM lag(status) OVER in_time
        OR price IS DISTINCT FROM lag(price) OVER in_time
),
versions AS (
    SELECT _id, (row_number() OVER in_time)::INTEGER AS version, status, price,
        since AS valid_from, lead(since) OVER in_time AS valid_to
    FROM changes
    WINDOW in_time AS (PARTITION BY _id ORDER BY since NULLS FIRST)
),
inquiries AS ({{ingest_inquiries}})
SELECT versions.*, count(request_id) AS n_inquiries
FROM versions LEFT JOIN inquiries ON property_id = _id
    AND coalesce(created_at >= valid_from, true) AND coalesce(created_at < valid_to, true)
GROUP BY ALL
