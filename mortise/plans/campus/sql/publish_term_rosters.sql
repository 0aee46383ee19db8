WITH seats AS ({{taken_seats}})
SELECT section_id, student_id, code, section_code, student_no, full_name,
    row_number() OVER (PARTITION BY section_id ORDER BY full_name NULLS LAST, student_id)::INTEGER
        AS roster_position,
    row_number() OVER (PARTITION BY student_id ORDER BY code NULLS LAST, section_id)::INTEGER
        AS schedule_position
FROM seats
WHERE term = '2025 Fall'
