WITH RECURSIVE points AS ({{listing_points}}),
steps AS MATERIALIZED (
    SELECT a._id AS here, b._id AS there
    FROM points a JOIN points b ON b.latitude BETWEEN a.latitude - 0.001 AND a.latitude + 0.001
    WHERE ({{metres_from_a_to_b}}) <= 100
),
reached(_id, origin) AS (
    SELECT _id, _id FROM points
    UNION
    SELECT there, origin FROM reached JOIN steps ON here = _id WHERE origin < there
)
SELECT _id, min(origin) AS neighbourhood_id, count(*) OVER (PARTITION BY min(origin)) AS n_listings
FROM reached
GROUP BY _id
