WITH lines AS ({{order_lines}})
SELECT o.id AS order_id, count(lines.id) AS n_lines, subtotal_cents AS stored_cents,
    coalesce(sum(amount), 0)::BIGINT AS computed_cents,
    subtotal_cents - computed_cents AS drift_cents
FROM food_orders o LEFT JOIN lines ON o.id = lines.order_id
GROUP BY o.id, subtotal_cents
