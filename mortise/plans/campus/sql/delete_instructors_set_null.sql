WITH deleted AS (
    SELECT row_id FROM app_requests WHERE target = 'instructors' AND op = 'INSERT'
    INTERSECT
    SELECT row_id FROM app_requests WHERE target = 'instructors' AND op = 'DELETE'
)
SELECT id, course_id, term_id, if(row_id IS NULL, s.instructor_id, NULL) AS instructor_id,
    row_id IS NOT NULL AS cleared
FROM sections s LEFT JOIN deleted ON row_id = s.instructor_id
