WITH ids(table_name, row_id) AS (
    SELECT 'reservations', id FROM reservations
    UNION ALL SELECT 'order_items', id FROM order_items
    UNION ALL SELECT 'enrollments', id FROM enrollments
)
SELECT table_name, row_id, count(*) AS n_copies FROM ids GROUP BY ALL HAVING count(*) > 1
