WITH asked AS (SELECT target, row_id FROM app_requests WHERE op = 'DELETE'),
gone_students AS (SELECT id FROM students SEMI JOIN asked ON target = 'students' AND row_id = id),
gone_sections AS (SELECT id FROM sections SEMI JOIN asked ON target = 'sections' AND row_id = id)
SELECT 'students' AS table_name, id AS row_id, 'requested' AS cause FROM gone_students
UNION
SELECT 'sections', id, 'requested' FROM gone_sections
UNION
SELECT 'enrollments', e.id,
    CASE WHEN b.id IS NULL THEN 'student' WHEN a.id IS NULL THEN 'section' ELSE 'both' END
FROM enrollments e
    LEFT JOIN gone_students a ON a.id = student_id
    LEFT JOIN gone_sections b ON b.id = section_id
WHERE coalesce(a.id, b.id) IS NOT NULL
