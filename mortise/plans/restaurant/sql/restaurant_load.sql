WITH lines AS ({{order_lines}}),
diner_rows AS (
    SELECT id, if(id >= 0 AND length(name) <= 200 AND length(phone) <= 20
        AND coalesce(length(email), 0) <= 255 AND created_at IS NOT NULL,
        'loaded', 'invalid') AS outcome
    FROM diners
),
dish_rows AS (
    SELECT id, if(id >= 0 AND length(name) <= 255 AND price_cents BETWEEN 0 AND 4294967295
        AND upper(strip_accents(category)) IN ('APPETIZER', 'MAIN', 'DESSERT', 'DRINK')
        AND available IS NOT NULL AND created_at IS NOT NULL, 'loaded', 'invalid') AS outcome
    FROM menu_items
),
reservation_rows AS (
    SELECT DISTINCT id, CASE
        WHEN (id >= 0 AND customer_id >= 0 AND reserved_at IS NOT NULL AND party_size IS NOT NULL
            AND upper(strip_accents(status)) IN ('BOOKED', 'SEATED', 'CANCELLED', 'COMPLETED')
            AND created_at IS NOT NULL) IS NOT TRUE THEN 'invalid'
        WHEN customer_id NOT IN (SELECT id FROM diner_rows WHERE outcome = 'loaded') THEN 'orphan'
        ELSE 'loaded'
    END AS outcome
    FROM reservations
),
order_rows AS (
    SELECT id, subtotal_cents, CASE
        WHEN (id >= 0 AND customer_id >= 0 AND subtotal_cents BETWEEN 0 AND 4294967295
            AND upper(strip_accents(status)) IN ('OPEN', 'PAID', 'CANCELLED')
            AND created_at IS NOT NULL) IS NOT TRUE THEN 'invalid'
        WHEN customer_id NOT IN (SELECT id FROM diner_rows WHERE outcome = 'loaded') THEN 'orphan'
        ELSE 'loaded'
    END AS outcome
    FROM food_orders
),
screened_lines AS (
    SELECT *, CASE
        WHEN (id >= 0 AND order_id >= 0 AND menu_item_id >= 0 AND amount >= 0
            AND unit_price_cents BETWEEN 0 AND 4294967295) IS NOT TRUE THEN 'invalid'
        WHEN order_id NOT IN (SELECT id FROM order_rows WHERE outcome = 'loaded')
            OR menu_item_id NOT IN (SELECT id FROM dish_rows WHERE outcome = 'loaded') THEN 'orphan'
    END AS fault
    FROM lines
),
unique_lines AS (
    SELECT order_id, amount, coalesce(fault,
        if(id > min(id) OVER (PARTITION BY order_id, menu_item_id, fault), 'duplicate', NULL)
    ) AS fault
    FROM screened_lines
),
line_rows AS (
    SELECT order_id, sum(amount) OVER (PARTITION BY order_id, fault) AS total,
        coalesce(fault, if(total > 4294967295, 'overflow', 'loaded')) AS outcome
    FROM unique_lines
),
totals AS (SELECT DISTINCT order_id AS id, total FROM line_rows WHERE outcome = 'loaded'),
all_rows(table_name, outcome, cents) AS (
    SELECT 'food_orders', outcome, if(outcome = 'loaded', coalesce(total, subtotal_cents), NULL)
    FROM order_rows LEFT JOIN totals USING (id)
    UNION ALL SELECT 'diners', outcome, NULL FROM diner_rows
    UNION ALL SELECT 'menu_items', outcome, NULL FROM dish_rows
    UNION ALL SELECT 'reservations', outcome, NULL FROM reservation_rows
    UNION ALL SELECT 'order_items', outcome, NULL FROM line_rows
)
SELECT table_name, outcome, count(*) AS n_rows, sum(cents)::BIGINT AS subtotal_cents
FROM all_rows
GROUP BY ALL
