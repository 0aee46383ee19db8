WITH seats AS ({{taken_seats}})
SELECT student_id, term_id, term, coalesce(sum(credit_hours), 0)::BIGINT AS term_hours,
    sum(term_hours) OVER (PARTITION BY student_id ORDER BY start_date NULLS LAST, term_id)::BIGINT
        AS total_hours
FROM seats
WHERE has_term
GROUP BY student_id, term_id, term, start_date
