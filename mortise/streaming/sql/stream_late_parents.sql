WITH diner_rows AS (
    SELECT id, NULL AS waits_for, id >= 0 AND length(name) <= 200 AND length(phone) <= 20
        AND coalesce(length(email), 0) <= 255 AND created_at IS NOT NULL AS valid
    FROM diners
),
visits AS (
    SELECT DISTINCT 'reservations' AS table_name, id, customer_id, created_at,
        upper(strip_accents(status)) IN ('BOOKED', 'SEATED', 'CANCELLED', 'COMPLETED')
            AND reserved_at IS NOT NULL AND party_size IS NOT NULL AS sound
    FROM reservations
    UNION ALL
    SELECT 'food_orders', id, customer_id, created_at, subtotal_cents BETWEEN 0 AND 4294967295
        AND upper(strip_accents(status)) IN ('OPEN', 'PAID', 'CANCELLED')
    FROM food_orders
),
visit_rows AS (
    SELECT table_name, id,
        if(customer_id IN (SELECT id FROM diner_rows WHERE valid), NULL, 'customer_id')
            AS waits_for,
        sound AND id >= 0 AND customer_id >= 0 AND created_at IS NOT NULL AS valid
    FROM visits
),
line_rows AS (
    SELECT DISTINCT id, CASE
        WHEN order_id NOT IN (
            SELECT id FROM visit_rows
            WHERE table_name = 'food_orders' AND valid AND waits_for IS NULL
        ) THEN 'order_id'
        WHEN menu_item_id NOT IN (SELECT id FROM menu_items) THEN 'menu_item_id'
    END AS waits_for, id >= 0 AND order_id >= 0 AND menu_item_id >= 0 AND qty IS NOT NULL
        AND unit_price_cents BETWEEN 0 AND 4294967295 AS valid
    FROM order_items
)
SELECT table_name, id,
    if(valid, if(waits_for IS NULL, 'stored', 'waiting'), 'invalid') AS outcome,
    if(valid, waits_for, NULL) AS waits_for
FROM (
    FROM visit_rows
    UNION ALL SELECT 'diners', * FROM diner_rows
    UNION ALL SELECT 'order_items', * FROM line_rows
)
