WITH requests AS ({{parsed_requests}}),
inserts AS (
    SELECT request_id, kind, TRY_CAST(text['course_id'] AS BIGINT) AS course_id,
        TRY_CAST(text['term_id'] AS BIGINT) AS term_id, text['section_code'] AS section_code,
        TRY_CAST(text['instructor_id'] AS BIGINT) AS instructor_id,
        coalesce(TRY_CAST(text['capacity'] AS INTEGER), 30) AS capacity
    FROM requests WHERE target = 'sections' AND op = 'INSERT'
),
screened AS (
    SELECT *, CASE
        WHEN (kind['course_id'] IN ('int', 'long') AND kind['term_id'] IN ('int', 'long')
            AND kind['section_code'] LIKE 'string%'
            AND coalesce(kind['instructor_id'], 'null') IN ('null', 'int', 'long')
            AND coalesce(kind['capacity'], 'int') = 'int' AND capacity >= 1
            AND coalesce(kind['schedule'], 'null') SIMILAR TO 'null|string.*'
            AND coalesce(kind['room'], 'null') SIMILAR TO 'null|string.*') IS NOT TRUE
            THEN 'invalid'
        WHEN course_id NOT IN (SELECT id FROM courses) OR term_id NOT IN (SELECT id FROM terms)
            OR instructor_id IS NOT NULL AND NOT EXISTS (
                FROM app_requests
                WHERE target = 'instructors' AND op = 'INSERT' AND row_id = instructor_id
            ) THEN 'orphan'
    END AS fault
    FROM inserts
),
judged AS (
    SELECT *, coalesce(fault, if(
        request_id > min(request_id) OVER (PARTITION BY fault, course_id, term_id, section_code)
            OR EXISTS (
                FROM sections s WHERE s.course_id = r.course_id AND s.term_id = r.term_id
                    AND s.section_code = r.section_code
            ),
        'duplicate', 'accepted')) AS outcome
    FROM screened r
)
SELECT request_id, outcome,
    (SELECT coalesce(max(id), 0) FROM sections) + row_number() OVER (ORDER BY request_id) AS id,
    course_id, term_id, section_code, instructor_id, capacity
FROM judged WHERE outcome = 'accepted'
UNION ALL BY NAME
SELECT request_id, outcome FROM judged WHERE outcome <> 'accepted'
