-- Departments and instructors as the earliest INSERT request for each id has them.
WITH requests AS ({{parsed_requests}})
SELECT target, row_id AS id,
    if(kind['department_id'] IN ('int', 'long'), text['department_id'], NULL)::BIGINT
        AS department_id
FROM requests
WHERE target IN ('departments', 'instructors') AND op = 'INSERT' AND row_id IS NOT NULL
QUALIFY request_id = min(request_id) OVER (PARTITION BY target, row_id)
