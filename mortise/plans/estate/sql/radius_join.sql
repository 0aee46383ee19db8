WITH a AS ({{saved_centres}}),
b AS ({{listing_points}})
SELECT request_id, _id, ({{metres_from_a_to_b}}) AS distance_m
FROM a, b
WHERE distance_m <= max_m
