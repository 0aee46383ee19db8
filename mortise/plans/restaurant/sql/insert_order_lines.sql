WITH RECURSIVE lines AS (
    SELECT DISTINCT *, coalesce(qty::HUGEINT * unit_price_cents, 0) AS amount,
        sent_at >= TIMESTAMPTZ '2025-09-01 00:00:00+00' AS in_batch
    FROM order_items
),
stored AS (
    SELECT order_id, sum(amount) AS total, bool_or(amount < 0) AS negative,
        list(menu_item_id) AS dishes
    FROM lines WHERE NOT in_batch
    GROUP BY ALL
),
batch AS MATERIALIZED (
    SELECT *, CASE
        WHEN NOT coalesce(id >= 0 AND order_id >= 0 AND menu_item_id >= 0 AND qty IS NOT NULL
            AND unit_price_cents BETWEEN 0 AND 4294967295 AND amount >= 0, false) THEN 'invalid'
        WHEN order_id NOT IN (SELECT id FROM food_orders)
            OR menu_item_id NOT IN (SELECT id FROM menu_items) THEN 'orphan'
    END AS fault
    FROM lines WHERE in_batch
),
candidates AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY sent_at, id) AS turn
    FROM batch WHERE fault IS NULL
),
steps AS (
    SELECT order_id, 0::BIGINT AS turn, NULL::BIGINT AS id, NULL::VARCHAR AS outcome,
        coalesce(total, 0) AS total, coalesce(negative, false) AS negative,
        coalesce(dishes, []) AS dishes
    FROM candidates LEFT JOIN stored USING (order_id) WHERE turn = 1
    UNION ALL
    SELECT c.order_id, c.turn, c.id,
        CASE WHEN list_contains(s.dishes, c.menu_item_id) THEN 'duplicate'
            WHEN s.negative OR s.total + c.amount > 4294967295 THEN 'overflow'
            ELSE 'accepted' END AS verdict,
        s.total + if(verdict = 'accepted', c.amount, 0), s.negative,
        if(verdict = 'accepted', list_append(s.dishes, c.menu_item_id), s.dishes)
    FROM steps s JOIN candidates c ON c.order_id = s.order_id AND c.turn = s.turn + 1
)
SELECT id, order_id, outcome, if(outcome = 'accepted', total, NULL)::BIGINT AS subtotal_cents
FROM steps WHERE turn > 0
UNION ALL
SELECT id, order_id, fault, NULL FROM batch WHERE fault IS NOT NULL
