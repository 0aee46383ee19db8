WITH lines AS ({{order_lines}})
SELECT date_trunc('hour', sent_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    upper(strip_accents(m.category)) AS category, count(*) AS n_lines,
    coalesce(sum(amount), 0)::BIGINT AS revenue_cents
FROM lines JOIN menu_items m ON m.id = menu_item_id
GROUP BY ALL
