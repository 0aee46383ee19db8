WITH orders AS ({{updated_orders}})
SELECT id, status, table_number, n_updates FROM orders
