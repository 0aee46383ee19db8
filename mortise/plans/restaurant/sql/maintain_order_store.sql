WITH parsed AS ({{parsed_requests}}),
requests AS (
    SELECT *, 1 + (sent_at >= '2025-09-01')::INT + (sent_at >= '2025-09-29')::INT AS batch,
        [batch, request_id] AS turn
    FROM parsed
    WHERE op = 'DELETE' OR op = 'UPDATE' AND NOT malformed AND if(
        target = 'order_items',
        kind['qty'] = 'int',
        coalesce(kind['table_number'], 'null') IN ('int', 'null') AND (kind['status'] IS NULL
            OR upper(strip_accents(text['status'])) IN ('OPEN', 'PAID', 'CANCELLED')))
),
stored AS (
    SELECT 'food_orders' AS target, id, id AS order_id, created_at::DATE AS order_day, status
    FROM food_orders
    UNION BY NAME
    SELECT 'order_items' AS target, l.id, order_id, created_at::DATE AS order_day, qty,
        unit_price_cents
    FROM order_items l JOIN food_orders o ON order_id = o.id
),
deletes AS (
    SELECT target, row_id, min(turn) AS turn FROM requests WHERE op = 'DELETE' GROUP BY ALL
),
lives AS (
    SELECT s.*, least(own.turn, parent.turn, [4]) AS last_turn
    FROM stored s
    LEFT JOIN deletes own ON own.target = s.target AND own.row_id = id
    LEFT JOIN deletes parent ON parent.target = 'food_orders' AND parent.row_id = order_id
),
after_batch AS (
    SELECT b.batch, order_day, l.target, last_turn[1] > b.batch AS present,
        count(*) FILTER (r.batch = b.batch) AS n_requests,
        coalesce(arg_max(upper(strip_accents(text['status'])), turn), status) AS status,
        coalesce(arg_max(TRY_CAST(text['qty'] AS INT), turn), qty)::HUGEINT * unit_price_cents
            AS cents
    FROM lives l
    CROSS JOIN (VALUES (1), (2), (3)) b (batch)
    LEFT JOIN requests r
        ON r.target = l.target AND row_id = id AND r.batch <= b.batch AND turn <= last_turn
    GROUP BY b.batch, order_day, l.target, id, last_turn, status, qty, unit_price_cents
)
SELECT batch, order_day, sum(n_requests)::BIGINT AS n_requests,
    count(*) FILTER (present AND target = 'food_orders') AS n_orders,
    count(*) FILTER (present AND target = 'food_orders' AND status = 'PAID') AS n_paid,
    count(*) FILTER (present AND target = 'order_items') AS n_lines,
    coalesce(sum(cents) FILTER (present), 0)::BIGINT AS revenue_cents
FROM after_batch
GROUP BY batch, order_day
HAVING sum(n_requests) > 0
