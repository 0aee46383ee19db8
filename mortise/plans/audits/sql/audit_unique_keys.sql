WITH members(table_name, key_name, row_id, parts) AS (
    SELECT 'students', 'student_no', id, [student_no] FROM students
    UNION SELECT 'students', 'email', id, [email] FROM students
    UNION SELECT 'terms', 'name', id, [name] FROM terms
    UNION SELECT 'courses', 'department_id,code', id, [department_id::VARCHAR, code] FROM courses
    UNION SELECT 'sections', 'course_id,term_id,section_code', id,
        [course_id::VARCHAR, term_id::VARCHAR, section_code] FROM sections
    UNION SELECT 'enrollments', 'student_id,section_id', id,
        [student_id, section_id]::VARCHAR[] FROM enrollments
    UNION SELECT 'order_items', 'order_id,menu_item_id', id,
        [order_id, menu_item_id]::VARCHAR[] FROM order_items
)
SELECT table_name, key_name, row_id, count(*) OVER equals AS group_size,
    min(row_id) OVER equals AS first_id
FROM members
WHERE list_count(parts) = len(parts)
WINDOW equals AS (PARTITION BY table_name, key_name, parts)
QUALIFY group_size > 1
