WITH clusters AS ({{diner_identity_clusters}})
SELECT cluster_id AS id, count(*) AS n_merged,
    sum((SELECT count(DISTINCT id) FROM reservations WHERE customer_id = c.id))::BIGINT
        AS n_reservations_moved,
    sum((SELECT count(*) FROM food_orders WHERE customer_id = c.id))::BIGINT AS n_orders_moved
FROM clusters c
WHERE c.id <> cluster_id
GROUP BY cluster_id
