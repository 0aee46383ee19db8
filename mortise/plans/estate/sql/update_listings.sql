WITH requests AS ({{sound_listing_edits}}),
changes AS (
    SELECT text['_id'] AS _id, count(*) AS n, max(sent_at) AS last_sent,
        arg_max(text['title'], (sent_at, request_id)) AS new_title,
        arg_max(text['description'], (sent_at, request_id)) AS new_description,
        arg_max(text['status'], (sent_at, request_id)) AS new_status,
        arg_max(text['price'], (sent_at, request_id))::DOUBLE AS new_price
    FROM requests
    GROUP BY ALL
)
SELECT _id, coalesce(new_title, title) AS title,
    coalesce(new_description, description) AS description, coalesce(new_status, status) AS status,
    coalesce(new_price, price) AS price, coalesce(last_sent, updated_at) AS updated_at,
    coalesce(n, 0) AS n_updates
FROM listings LEFT JOIN changes USING (_id)
