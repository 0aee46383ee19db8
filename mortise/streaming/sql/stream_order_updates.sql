WITH orders AS ({{updated_orders}})
SELECT id, status, table_number, updated_at FROM orders WHERE n_updates > 0
