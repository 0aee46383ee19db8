WITH RECURSIVE requests AS ({{parsed_requests}}),
inserts AS (
    SELECT *, text['student_no'] AS number, text['email'] AS mail,
        (kind['student_no'] LIKE 'string%' AND kind['full_name'] LIKE 'string%'
            AND coalesce(kind['email'], 'null') SIMILAR TO 'null|string.*'
            AND coalesce(kind['enrolled_at'] = 'string day', true)) IS TRUE AS sound
    FROM requests WHERE target = 'students' AND op = 'INSERT'
),
queue AS MATERIALIZED (
    SELECT request_id, row_number() OVER (ORDER BY request_id) AS place,
        ['number ' || number, 'mail ' || mail] AS wanted
    FROM inserts
    WHERE sound AND NOT EXISTS (FROM students WHERE student_no = number)
        AND NOT EXISTS (FROM students WHERE email = mail)
),
-- The queue is served one request at a time, keeping a list of all that has been taken.
served(place, request_id, accepted, taken) AS (
    SELECT 0::BIGINT, NULL::BIGINT, false, []::VARCHAR[]
    UNION ALL
    SELECT queue.place, queue.request_id, NOT list_has_any(taken, wanted),
        if(list_has_any(taken, wanted), taken, taken || wanted)
    FROM served JOIN queue ON queue.place = served.place + 1
),
stored AS (
    SELECT request_id,
        (SELECT coalesce(max(id), 0) FROM students) + row_number() OVER (ORDER BY request_id) AS id,
        number AS student_no, mail AS email,
        coalesce(text['enrolled_at']::DATE, (sent_at AT TIME ZONE 'UTC')::DATE) AS enrolled_at
    FROM inserts
    WHERE request_id IN (SELECT request_id FROM served WHERE accepted)
)
SELECT request_id,
    CASE WHEN NOT sound THEN 'invalid' WHEN id IS NULL THEN 'duplicate' ELSE 'accepted' END
        AS outcome,
    id, student_no, email, enrolled_at
FROM inserts LEFT JOIN stored USING (request_id)
