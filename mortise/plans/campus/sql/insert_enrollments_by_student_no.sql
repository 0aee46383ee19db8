WITH requests AS ({{parsed_requests}}),
new_students AS ({{insert_students}}),
numbers AS (
    SELECT student_no, min(id) AS student_id
    FROM (SELECT id, student_no FROM students UNION ALL SELECT id, student_no FROM new_students)
    GROUP BY student_no
),
inserts AS (
    SELECT request_id, kind, student_id, TRY_CAST(text['section_id'] AS BIGINT) AS section_id
    FROM requests LEFT JOIN numbers ON student_no = text['student_no']
    WHERE target = 'enrollments' AND op = 'INSERT'
),
screened AS (
    SELECT *, CASE
        WHEN (kind['student_no'] LIKE 'string%' AND kind['section_id'] IN ('int', 'long'))
            IS NOT TRUE THEN 'invalid'
        WHEN student_id IS NULL OR section_id NOT IN (SELECT id FROM sections) THEN 'orphan'
    END AS fault
    FROM inserts
)
SELECT request_id,
    if(request_id > min(request_id) OVER (PARTITION BY student_id, section_id) OR EXISTS (
        FROM enrollments e WHERE e.student_id = r.student_id AND e.section_id = r.section_id
    ), 'duplicate', 'accepted') AS outcome,
    student_id, section_id
FROM screened r WHERE fault IS NULL
UNION ALL
SELECT request_id, fault, NULL, NULL FROM screened WHERE fault IS NOT NULL
