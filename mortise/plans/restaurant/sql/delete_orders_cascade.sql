WITH deleted AS (
    SELECT id FROM food_orders
    WHERE id IN (SELECT row_id FROM app_requests WHERE target = 'food_orders' AND op = 'DELETE')
)
SELECT 'food_orders' AS table_name, id AS row_id, id AS order_id FROM deleted
UNION
SELECT 'order_items', id, order_id FROM order_items WHERE order_id IN (FROM deleted)
