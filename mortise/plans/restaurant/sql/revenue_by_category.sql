WITH lines AS ({{order_lines}})
SELECT upper(strip_accents(m.category)) AS category, sum(amount)::BIGINT AS revenue_cents
FROM lines JOIN menu_items m ON m.id = menu_item_id
GROUP BY ALL
