WITH stored AS (
    SELECT _id, listings.title, listings.description, listings.price, longitude, latitude
    FROM listings LEFT JOIN ({{listing_points}}) USING (_id)
),
sent AS (
    SELECT text['_id'] AS _id, text['title'] AS title, text['description'] AS description,
        text['price']::DOUBLE AS price, text['location.coordinates[0]']::DOUBLE AS longitude,
        text['location.coordinates[1]']::DOUBLE AS latitude
    FROM ({{judged_documents}})
    WHERE target = 'listings' AND sound AND text['_id'] IS NOT NULL
    QUALIFY request_id = max(request_id) OVER (PARTITION BY text['_id'])
),
upserted AS (FROM sent UNION ALL FROM stored ANTI JOIN sent USING (_id)),
edits AS (
    SELECT text['_id'] AS _id, arg_max(text['title'], (sent_at, request_id)) AS new_title,
        arg_max(text['description'], (sent_at, request_id)) AS new_description,
        arg_max(text['price'], (sent_at, request_id))::DOUBLE AS new_price
    FROM ({{sound_listing_edits}})
    GROUP BY ALL
),
b AS MATERIALIZED (
    SELECT 'stored' AS stage, * FROM stored
    UNION ALL SELECT 'upserted', * FROM upserted
    UNION ALL
    SELECT 'edited', _id, coalesce(new_title, title), coalesce(new_description, description),
        coalesce(new_price, price), longitude, latitude
    FROM upserted LEFT JOIN edits USING (_id)
),
a AS (SELECT -0.186964::DOUBLE AS longitude, 5.603717::DOUBLE AS latitude),
texts AS (
    SELECT stage || _id AS _id, unnest(['title', 'description']) AS field,
        unnest([title, description]) AS text
    FROM b
),
postings AS ({{postings_of_texts}})
SELECT stage, 'text' AS search, b._id, title, price,
    sum(0.5 + 0.5 * tf::DOUBLE / n_tokens) AS score, NULL::DOUBLE AS distance_m
FROM b JOIN postings ON postings._id = stage || b._id
WHERE term IN ('garden', 'modern')
GROUP BY ALL
UNION ALL
SELECT stage, 'radius', _id, title, price, NULL, ({{metres_from_a_to_b}}) AS distance_m
FROM a, b
WHERE distance_m <= 5000
