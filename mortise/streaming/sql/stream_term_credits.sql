WITH seats AS ({{taken_seats}})
SELECT student_id, term_id, count(*) AS n_sections, sum(credit_hours)::BIGINT AS credit_hours
FROM seats
WHERE term_id IS NOT NULL
GROUP BY ALL
