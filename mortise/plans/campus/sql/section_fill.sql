SELECT s.id AS section_id, term_id, capacity, count(DISTINCT student_id) AS n_students,
    if(capacity >= 1, n_students / capacity, NULL) AS fill_rate,
    if(capacity >= 1, greatest(n_students - capacity, 0), NULL) AS n_over
FROM sections s LEFT JOIN enrollments e ON e.section_id = s.id
GROUP BY s.id, term_id, capacity
