WITH requests AS ({{parsed_requests}}),
department_rows AS (
    SELECT row_id AS id, CASE
        WHEN NOT sound THEN 'invalid'
        WHEN request_id > min(request_id) OVER (PARTITION BY sound, row_id)
            OR request_id > min(request_id) OVER (PARTITION BY sound, text['code']) THEN 'duplicate'
        ELSE 'loaded'
    END AS outcome
    FROM (
        SELECT *, (row_id IS NOT NULL AND kind['code'] LIKE 'string%'
            AND kind['name'] LIKE 'string%') IS TRUE AS sound
        FROM requests WHERE target = 'departments' AND op = 'INSERT'
    )
),
loaded_departments AS (SELECT id FROM department_rows WHERE outcome = 'loaded'),
instructor_rows AS (
    SELECT row_id AS id, coalesce(fault, if(
        request_id > min(request_id) OVER (PARTITION BY fault, row_id)
            OR text['email'] IS NOT NULL
            AND request_id > min(request_id) OVER (PARTITION BY fault, text['email']),
        'duplicate', 'loaded')) AS outcome
    FROM (
        SELECT *, CASE
            WHEN (row_id IS NOT NULL AND kind['full_name'] LIKE 'string%'
                AND coalesce(kind['email'], 'null') SIMILAR TO 'null|string.*'
                AND coalesce(kind['department_id'], 'null') IN ('null', 'int', 'long')
                AND coalesce(kind['hired_at'], 'null') IN ('null', 'string day')) IS NOT TRUE
                THEN 'invalid'
            WHEN kind['department_id'] <> 'null'
                AND TRY_CAST(text['department_id'] AS BIGINT) NOT IN (FROM loaded_departments)
                THEN 'orphan'
        END AS fault
        FROM requests WHERE target = 'instructors' AND op = 'INSERT'
    )
),
student_rows AS (
    SELECT id, CASE
        WHEN invalid THEN 'invalid'
        WHEN id > min(id) OVER (PARTITION BY invalid, student_no)
            OR email IS NOT NULL AND id > min(id) OVER (PARTITION BY invalid, email)
            THEN 'duplicate'
        ELSE 'loaded'
    END AS outcome
    FROM (
        SELECT *, student_no IS NULL OR full_name IS NULL OR enrolled_at IS NULL AS invalid
        FROM students
    )
),
term_rows AS (
    SELECT id, CASE
        WHEN invalid THEN 'invalid'
        WHEN id > min(id) OVER (PARTITION BY invalid, name) THEN 'duplicate'
        ELSE 'loaded'
    END AS outcome
    FROM (SELECT *, name IS NULL OR (start_date < end_date) IS NOT TRUE AS invalid FROM terms)
),
course_rows AS (
    SELECT id, coalesce(fault, if(
        id > min(id) OVER (PARTITION BY fault, department_id, code), 'duplicate', 'loaded'
    )) AS outcome
    FROM (
        SELECT *, CASE
            WHEN department_id IS NULL OR code IS NULL OR title IS NULL
                OR (credit_hours BETWEEN 1 AND 6) IS NOT TRUE THEN 'invalid'
            WHEN department_id NOT IN (FROM loaded_departments) THEN 'orphan'
        END AS fault
        FROM courses
    )
),
section_rows AS (
    SELECT id, coalesce(fault, if(
        id > min(id) OVER (PARTITION BY fault, course_id, term_id, section_code),
        'duplicate', 'loaded')) AS outcome
    FROM (
        SELECT *, CASE
            WHEN course_id IS NULL OR term_id IS NULL OR section_code IS NULL
                OR (capacity > 0) IS NOT TRUE THEN 'invalid'
            WHEN course_id NOT IN (SELECT id FROM course_rows WHERE outcome = 'loaded')
                OR term_id NOT IN (SELECT id FROM term_rows WHERE outcome = 'loaded')
                OR instructor_id IS NOT NULL
                AND instructor_id NOT IN (SELECT id FROM instructor_rows WHERE outcome = 'loaded')
                THEN 'orphan'
        END AS fault
        FROM sections
    )
),
enrollment_rows AS (
    SELECT id, coalesce(fault, if(
        id > min(id) OVER (PARTITION BY fault, student_id, section_id), 'duplicate', 'loaded'
    )) AS outcome
    FROM (
        SELECT DISTINCT *, CASE
            WHEN student_id IS NULL OR section_id IS NULL OR enrolled_on IS NULL THEN 'invalid'
            WHEN student_id NOT IN (SELECT id FROM student_rows WHERE outcome = 'loaded')
                OR section_id NOT IN (SELECT id FROM section_rows WHERE outcome = 'loaded')
                THEN 'orphan'
        END AS fault
        FROM enrollments
    )
),
all_rows(table_name, outcome) AS (
    SELECT 'departments', outcome FROM department_rows
    UNION ALL SELECT 'instructors', outcome FROM instructor_rows
    UNION ALL SELECT 'students', outcome FROM student_rows
    UNION ALL SELECT 'terms', outcome FROM term_rows
    UNION ALL SELECT 'courses', outcome FROM course_rows
    UNION ALL SELECT 'sections', outcome FROM section_rows
    UNION ALL SELECT 'enrollments', outcome FROM enrollment_rows
)
SELECT table_name, outcome, count(*) AS n_rows FROM all_rows GROUP BY ALL
