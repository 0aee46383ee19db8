-- The key of every row of a table that others refer to.
WITH staff AS ({{requested_staff}})
SELECT target AS parent, id AS key FROM staff
UNION ALL SELECT 'diners', id FROM diners
UNION ALL SELECT 'menu_items', id FROM menu_items
UNION ALL SELECT 'food_orders', id FROM food_orders
UNION ALL SELECT 'terms', id FROM terms
UNION ALL SELECT 'courses', id FROM courses
UNION ALL SELECT 'students', id FROM students
UNION ALL SELECT 'sections', id FROM sections
