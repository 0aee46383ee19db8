WITH seats AS ({{taken_seats}})
SELECT student_id, code, title, section_code, student_no, full_name FROM seats WHERE section_id = 1
