WITH cells AS ({{landed_cells}}),
numbers AS (SELECT *, TRY_CAST(value AS BIGINT) AS number FROM cells)
SELECT table_name, row_id, column_name, 'range' AS rule, value AS bad_value
FROM numbers
WHERE column_name = 'credit_hours' AND number NOT BETWEEN 1 AND 6
    OR column_name = 'capacity' AND number < 1
UNION ALL
SELECT table_name, row_id, column_name, 'unsigned', value
FROM numbers
WHERE column_name LIKE '%cents' AND number NOT BETWEEN 0 AND 4294967295
    OR column_name IN ('id', 'customer_id', 'order_id', 'menu_item_id') AND number < 0
    AND table_name IN ('diners', 'menu_items', 'reservations', 'food_orders', 'order_items')
UNION ALL
SELECT 'terms', id, 'end_date', 'date_order', end_date::VARCHAR
FROM terms
WHERE start_date >= end_date
