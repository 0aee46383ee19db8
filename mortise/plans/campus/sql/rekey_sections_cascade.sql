WITH rekeys AS ({{judged_rekeys}})
SELECT DISTINCT id, student_id, coalesce(new_key, section_id) AS section_id,
    new_key IS NOT NULL AS changed
FROM enrollments e LEFT JOIN rekeys ON target = 'sections' AND old_key = e.section_id
