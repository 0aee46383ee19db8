SELECT id, student_id, section_id, enrolled_on, grade,
    row_number() OVER (PARTITION BY student_id ORDER BY enrolled_on NULLS LAST, id)::INTEGER
        AS position
FROM (SELECT DISTINCT * FROM enrollments)
WHERE student_id IN (SELECT row_id FROM app_requests WHERE target = 'students' AND op = 'FIND')
