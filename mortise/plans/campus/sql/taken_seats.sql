-- Each pair of an existing student and an existing section with a course, once.
SELECT student_id, section_id, student_no, full_name, term_id, t.name AS term, t.start_date,
    t.id IS NOT NULL AS has_term, code, title, credit_hours, section_code, schedule, room
FROM (SELECT DISTINCT student_id, section_id FROM enrollments)
    JOIN students ON students.id = student_id
    JOIN sections ON sections.id = section_id
    JOIN courses ON courses.id = course_id
    LEFT JOIN terms t ON t.id = term_id
