WITH requests AS ({{parsed_requests}})
SELECT id, request_id, grade AS old_grade, text['grade'] AS new_grade
FROM requests JOIN enrollments ON id = row_id
WHERE target = 'enrollments' AND op = 'UPDATE' AND kind['grade'] SIMILAR TO 'null|string.*'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, request_id DESC) = 1
