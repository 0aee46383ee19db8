WITH requests AS ({{parsed_requests}}),
lines AS (
    SELECT DISTINCT *, max(sent_at) OVER (PARTITION BY order_id) AS last_insert FROM order_items
    WHERE order_id IN (SELECT id FROM food_orders)
),
events AS (
    SELECT id, order_id, unit_price_cents, qty, 'INSERT' AS op, sent_at, NULL AS request_id,
        true AS seen
    FROM lines
    UNION ALL
    SELECT id, order_id, unit_price_cents, TRY_CAST(text['qty'] AS INTEGER), op, r.sent_at,
        request_id, r.sent_at < last_insert
    FROM lines JOIN requests r ON row_id = id AND r.sent_at >= lines.sent_at
    WHERE target = 'order_items' AND (op = 'DELETE' OR op = 'UPDATE' AND kind['qty'] = 'int')
),
amounts AS (
    SELECT order_id,
        if(bool_or(op = 'DELETE' AND seen), 0, unit_price_cents
            * last(qty ORDER BY sent_at, request_id NULLS FIRST) FILTER (seen)) AS stored,
        if(bool_or(op = 'DELETE'), 0, unit_price_cents
            * last(qty ORDER BY sent_at, request_id NULLS FIRST)) AS final
    FROM events
    GROUP BY id, order_id, unit_price_cents
)
SELECT order_id, coalesce(sum(stored), 0)::BIGINT AS stored_cents,
    coalesce(sum(final), 0)::BIGINT AS true_cents, stored_cents <> true_cents AS stale
FROM amounts
GROUP BY order_id
