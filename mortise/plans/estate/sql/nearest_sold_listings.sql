WITH points AS ({{listing_points}}),
pairs AS (
    SELECT a._id, b._id AS sold_id, b.price AS sold_price, ({{metres_from_a_to_b}}) AS distance_m
    FROM points a JOIN points b USING (type)
    WHERE a.status = 'FOR_SALE' AND b.status = 'SOLD' AND distance_m <= 5000
)
SELECT _id,
    row_number() OVER (PARTITION BY _id ORDER BY round(distance_m, 3), sold_id)::INTEGER
        AS position,
    sold_id, sold_price, distance_m
FROM pairs
QUALIFY position <= 5
