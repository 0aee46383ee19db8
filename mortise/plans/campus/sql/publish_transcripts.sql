WITH scale (letter, tenths) AS (
    VALUES ('A+', 40), ('A', 40), ('A-', 37), ('B+', 33), ('B', 30), ('B-', 27), ('C+', 23),
        ('C', 20), ('C-', 17), ('D+', 13), ('D', 10), ('D-', 7), ('F', 0)
),
seats AS (
    FROM enrollments QUALIFY row_number() OVER (PARTITION BY student_id, section_id ORDER BY id) = 1
),
sums AS (
    SELECT student_id, term_id, start_date,
        sum(credit_hours) FILTER (tenths IS NOT NULL AND credit_hours > 0) AS hours,
        sum(credit_hours::BIGINT * tenths) FILTER (credit_hours > 0) AS points
    FROM seats
    JOIN students ON students.id = student_id
    JOIN sections ON sections.id = section_id
    JOIN courses ON courses.id = course_id
    JOIN terms ON terms.id = term_id
    LEFT JOIN scale ON letter = upper(trim(grade, ' '))
    GROUP BY ALL
)
SELECT student_id, term_id, coalesce(hours, 0)::BIGINT AS graded_hours,
    points / (10 * hours) AS term_gpa,
    sum(points) OVER so_far / (10 * sum(hours) OVER so_far) AS total_gpa,
    CASE WHEN hours > 0 THEN 1 + (
        SELECT count(*) FROM sums other
        WHERE other.term_id = sums.term_id AND other.points * sums.hours > sums.points * other.hours
    ) END AS term_rank
FROM sums
WINDOW so_far AS (PARTITION BY student_id ORDER BY start_date NULLS LAST, term_id)
