WITH a AS ({{saved_centres}}),
b AS MATERIALIZED (
    SELECT request_id, concat_ws(' ', text['title'], text['description']) AS words,
        text['location.coordinates[0]']::DOUBLE AS longitude,
        text['location.coordinates[1]']::DOUBLE AS latitude
    FROM ({{judged_documents}}) ANTI JOIN listings ON text['_id'] = listings._id
    WHERE target = 'listings' AND outcome = 'accepted'
),
saved AS MATERIALIZED (
    SELECT request_id, text['search'] AS words,
        min(request_id) OVER (PARTITION BY text['search']) AS search_id
    FROM ({{parsed_requests}})
    WHERE target = 'listings' AND op = 'FIND' AND kind['search'] LIKE 'string%'
),
texts AS (
    SELECT request_id AS _id, 'listing' AS field, words AS text FROM b
    UNION SELECT search_id, 'search', words FROM saved
),
terms AS MATERIALIZED ({{postings_of_texts}}),
matches AS (
    SELECT listing._id AS request_id, search._id AS search_id, count(*)::INTEGER AS matched_terms
    FROM terms listing JOIN terms search USING (term)
    WHERE listing.field = 'listing' AND search.field = 'search'
    GROUP BY ALL
)
SELECT matches.request_id, 'text' AS kind, search_id, count(*) AS n_saved, matched_terms,
    NULL::DOUBLE AS distance_m
FROM matches JOIN saved USING (search_id)
WHERE saved.request_id < matches.request_id
GROUP BY ALL
UNION ALL
SELECT b.request_id, 'radius', a.request_id, 1, NULL, ({{metres_from_a_to_b}}) AS distance_m
FROM a, b
WHERE a.request_id < b.request_id AND distance_m <= max_m
