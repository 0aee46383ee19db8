WITH documents AS ({{judged_documents}}),
properties AS (
    SELECT request_id, kind, text, payload,
        if(sound AND text['_id'] IN (SELECT _id FROM listings), 'duplicate', outcome) AS outcome
    FROM documents WHERE target = 'listings'
)
SELECT request_id, outcome, text['type'] AS type, text['status'] AS status,
    text['price']::DOUBLE AS price, text['address.city'] AS city,
    text['location.coordinates[0]']::DOUBLE AS longitude,
    text['location.coordinates[1]']::DOUBLE AS latitude,
    if(kind['amenities'] = 'array', json_array_length(payload, '$.amenities'), NULL)::INTEGER
        AS n_amenities
FROM properties WHERE outcome = 'accepted'
UNION ALL BY NAME
SELECT request_id, outcome FROM properties WHERE outcome <> 'accepted'
