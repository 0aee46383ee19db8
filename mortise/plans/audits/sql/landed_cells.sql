-- Every value of the ten flat tables as (table_name, row_id, column_name, value), copies merged.
WITH all_rows(table_name, row_id, cells) AS (
    SELECT 'diners', id, t::MAP(VARCHAR, VARCHAR) FROM diners t
    UNION ALL SELECT 'menu_items', id, t::MAP(VARCHAR, VARCHAR) FROM menu_items t
    UNION ALL SELECT 'food_orders', id, t::MAP(VARCHAR, VARCHAR) FROM food_orders t
    UNION ALL SELECT 'terms', id, t::MAP(VARCHAR, VARCHAR) FROM terms t
    UNION ALL SELECT 'courses', id, t::MAP(VARCHAR, VARCHAR) FROM courses t
    UNION ALL SELECT 'students', id, t::MAP(VARCHAR, VARCHAR) FROM students t
    UNION ALL SELECT 'sections', id, t::MAP(VARCHAR, VARCHAR) FROM sections t
    UNION ALL SELECT 'reservations', id, t::MAP(VARCHAR, VARCHAR)
        FROM (SELECT DISTINCT * FROM reservations) t
    UNION ALL SELECT 'order_items', id, t::MAP(VARCHAR, VARCHAR)
        FROM (SELECT DISTINCT * FROM order_items) t
    UNION ALL SELECT 'enrollments', id, t::MAP(VARCHAR, VARCHAR)
        FROM (SELECT DISTINCT * FROM enrollments) t
)
SELECT table_name, row_id, unnest(map_keys(cells)) AS column_name,
    unnest(map_values(cells)) AS value
FROM all_rows
