WITH parents(target, row_id) AS (
    SELECT 'diners', id FROM diners
    UNION ALL SELECT 'menu_items', id FROM menu_items
    UNION ALL SELECT 'courses', id FROM courses
    UNION ALL SELECT 'terms', id FROM terms
),
children(target, row_id) AS (
    SELECT 'diners', customer_id FROM (SELECT DISTINCT * FROM reservations)
    UNION ALL SELECT 'diners', customer_id FROM food_orders
    UNION ALL SELECT 'menu_items', menu_item_id FROM (SELECT DISTINCT * FROM order_items)
    UNION ALL SELECT 'courses', course_id FROM sections
    UNION ALL SELECT 'terms', term_id FROM sections
),
asked AS (
    SELECT DISTINCT target, row_id FROM app_requests
    WHERE op = 'DELETE' AND row_id IS NOT NULL
        AND target IN ('diners', 'menu_items', 'courses', 'terms')
)
SELECT asked.target AS table_name, asked.row_id,
    CASE
        WHEN count(parents.row_id) = 0 THEN 'missing'
        WHEN count(children.row_id) > 0 THEN 'blocked'
        ELSE 'deleted'
    END AS outcome,
    count(children.row_id) AS n_references
FROM asked LEFT JOIN parents USING (target, row_id) LEFT JOIN children USING (target, row_id)
GROUP BY asked.target, asked.row_id
