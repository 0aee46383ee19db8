WITH documents AS ({{judged_documents}}),
winners AS (
    SELECT text['_id'] AS _id, request_id, text
    FROM documents
    WHERE target = 'listings' AND sound AND text['_id'] IS NOT NULL
    QUALIFY request_id = max(request_id) OVER (PARTITION BY text['_id'])
)
SELECT _id, if(_id IN (SELECT _id FROM listings), 'replaced', 'inserted') AS outcome, request_id,
    text['title'] AS title, text['status'] AS status, text['price']::DOUBLE AS price,
    text['bedrooms']::INTEGER AS bedrooms, text['address.city'] AS city
FROM winners
UNION ALL
SELECT _id, 'kept', NULL, title, status, price, bedrooms, address.city
FROM listings ANTI JOIN winners USING (_id)
