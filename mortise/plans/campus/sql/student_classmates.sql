WITH seats AS (
    SELECT DISTINCT student_id, section_id, term_id
    FROM enrollments JOIN sections ON section_id = sections.id
    WHERE student_id IS NOT NULL AND term_id IS NOT NULL
),
pairs AS (
    SELECT own.student_id, own.term_id, own.student_id = other.student_id AS same,
        count(*) AS shared
    FROM seats own JOIN seats other USING (section_id)
    WHERE own.student_id IN (
        SELECT row_id FROM app_requests WHERE target = 'students' AND op = 'FIND')
    GROUP BY own.student_id, own.term_id, other.student_id
)
SELECT student_id, term_id, max(shared) AS n_sections, count(*) FILTER (NOT same) AS n_classmates,
    count(*) FILTER (NOT same AND shared > 1) AS n_frequent
FROM pairs
GROUP BY student_id, term_id
