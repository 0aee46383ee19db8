-- The value of each of the eleven foreign keys in every row, copies merged.
WITH staff AS ({{requested_staff}})
SELECT target AS table_name, id AS row_id, 'department_id' AS column_name, department_id AS key,
    'departments' AS parent
FROM staff WHERE target = 'instructors'
UNION SELECT 'reservations', id, 'customer_id', customer_id, 'diners' FROM reservations
UNION SELECT 'food_orders', id, 'customer_id', customer_id, 'diners' FROM food_orders
UNION SELECT 'order_items', id, 'order_id', order_id, 'food_orders' FROM order_items
UNION SELECT 'order_items', id, 'menu_item_id', menu_item_id, 'menu_items' FROM order_items
UNION SELECT 'courses', id, 'department_id', department_id, 'departments' FROM courses
UNION SELECT 'sections', id, 'course_id', course_id, 'courses' FROM sections
UNION SELECT 'sections', id, 'term_id', term_id, 'terms' FROM sections
UNION SELECT 'sections', id, 'instructor_id', instructor_id, 'instructors' FROM sections
UNION SELECT 'enrollments', id, 'student_id', student_id, 'students' FROM enrollments
UNION SELECT 'enrollments', id, 'section_id', section_id, 'sections' FROM enrollments
