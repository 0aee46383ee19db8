WITH seats AS ({{taken_seats}})
SELECT student_no, full_name, sum(credit_hours)::BIGINT AS credit_hours
FROM seats
WHERE term = '2025 Fall'
GROUP BY ALL
