WITH lines AS ({{order_lines}})
SELECT order_id, count(*) AS n_lines, coalesce(sum(amount), 0)::BIGINT AS subtotal_cents,
    (min(amount) < 0 OR sum(amount) > 4294967295) IS TRUE AS out_of_range
FROM lines
WHERE order_id IN (SELECT id FROM food_orders)
GROUP BY order_id
