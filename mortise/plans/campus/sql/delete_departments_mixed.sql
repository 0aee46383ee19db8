WITH staff AS ({{requested_staff}}),
asked AS (
    SELECT DISTINCT row_id,
        EXISTS (FROM staff WHERE target = 'departments' AND id = row_id) AS found,
        (SELECT count(*) FROM courses WHERE department_id = row_id) AS n_courses,
        (SELECT count(*) FROM staff WHERE target = 'instructors' AND department_id = row_id)
            AS n_instructors
    FROM app_requests
    WHERE target = 'departments' AND op = 'DELETE' AND row_id IS NOT NULL
)
SELECT row_id AS department_id,
    CASE WHEN NOT found THEN 'missing' WHEN n_courses > 0 THEN 'blocked' ELSE 'deleted' END
        AS outcome,
    n_courses, n_instructors, if(outcome = 'deleted', n_instructors, 0) AS n_cleared
FROM asked
