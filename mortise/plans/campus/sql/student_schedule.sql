WITH seats AS ({{taken_seats}})
SELECT student_id, section_id, full_name, term, code, title, section_code, schedule, room
FROM seats
WHERE student_no = 'SN000000001' AND term = '2025 Fall'
