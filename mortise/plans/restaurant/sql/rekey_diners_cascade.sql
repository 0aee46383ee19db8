WITH rekeys AS ({{judged_rekeys}}),
holders(table_name, row_id, old_key) AS (
    SELECT 'diners', id, id FROM diners
    UNION SELECT 'reservations', id, customer_id FROM reservations
    UNION SELECT 'food_orders', id, customer_id FROM food_orders
)
SELECT holders.*, new_key FROM holders JOIN rekeys USING (old_key) WHERE target = 'diners'
