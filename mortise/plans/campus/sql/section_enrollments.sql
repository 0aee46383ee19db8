SELECT id, section_id, student_id, enrolled_on, grade,
    row_number() OVER (PARTITION BY section_id ORDER BY enrolled_on NULLS LAST, id)::INTEGER
        AS position
FROM (SELECT DISTINCT * FROM enrollments)
WHERE section_id IN (SELECT row_id FROM app_requests WHERE target = 'sections' AND op = 'FIND')
