SELECT id, course_id, section_code, instructor_id, capacity, schedule, room,
    row_number() OVER (PARTITION BY course_id ORDER BY section_code NULLS LAST, id)::INTEGER
        AS position
FROM sections
WHERE term_id IN (SELECT id FROM terms WHERE name = '2025 Fall')
