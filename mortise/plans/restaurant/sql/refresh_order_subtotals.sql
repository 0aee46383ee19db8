WITH lines AS ({{order_lines}}),
totals AS (
    SELECT order_id, coalesce(sum(amount), 0) AS total,
        if(min(amount) < 0 OR sum(amount) > 4294967295, 'refused', 'refreshed') AS outcome
    FROM lines
    GROUP BY order_id
    HAVING max(sent_at) >= TIMESTAMPTZ '2025-09-01 00:00:00+00'
)
SELECT id AS order_id, coalesce(totals.outcome, 'untouched') AS outcome,
    if(totals.outcome = 'refreshed', total, subtotal_cents)::BIGINT AS subtotal_cents
FROM food_orders LEFT JOIN totals ON id = totals.order_id
