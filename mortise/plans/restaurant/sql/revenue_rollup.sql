WITH lines AS ({{order_lines}}),
sales AS (
    SELECT date_trunc('month', o.created_at AT TIME ZONE 'UTC')::DATE AS month,
        upper(strip_accents(m.category)) AS category, menu_item_id, order_id,
        coalesce(amount, 0) AS amount, upper(strip_accents(o.status)) = 'PAID' AS paid
    FROM lines JOIN food_orders o ON o.id = order_id JOIN menu_items m ON m.id = menu_item_id
    WHERE o.created_at IS NOT NULL
)
SELECT (grouping(month) + grouping(category) + grouping(menu_item_id))::INTEGER AS level,
    month, category, menu_item_id, count(DISTINCT order_id) AS n_orders,
    sum(amount)::BIGINT AS revenue_cents, sum(if(paid, amount, 0))::BIGINT AS paid_cents
FROM sales
GROUP BY ROLLUP (month, category, menu_item_id)
HAVING count(*) > 0
