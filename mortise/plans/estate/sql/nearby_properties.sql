WITH b AS ({{listing_points}}),
a AS (SELECT -0.186964::DOUBLE AS longitude, 5.603717::DOUBLE AS latitude)
SELECT _id, title, price, address.city AS city, ({{metres_from_a_to_b}}) AS distance_m
FROM a, b
WHERE distance_m <= 5000
