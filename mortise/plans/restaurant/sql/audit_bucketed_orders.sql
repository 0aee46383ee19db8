WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY order_id, menu_item_id) > 1 AS repeated
    FROM ({{order_lines}})
    WHERE order_id IS NOT NULL
)
SELECT coalesce(o.id, order_id) AS order_id, o.id IS NULL AS orphaned, count(order_id) AS n_lines,
    count(DISTINCT menu_item_id) FILTER (repeated) AS n_repeated_dishes,
    subtotal_cents AS stored_cents, TRY_CAST(coalesce(sum(amount), 0) AS BIGINT) AS computed_cents
FROM food_orders o FULL JOIN lines ON o.id = order_id
GROUP BY o.id, lines.order_id, subtotal_cents
