-- The REKEY requests for diners and sections that are applied.
WITH ids(target, id) AS (
    SELECT 'diners', id FROM diners UNION ALL SELECT 'sections', id FROM sections
),
counted AS (
    SELECT DISTINCT request_id, r.target, row_id, new_id
    FROM app_requests r SEMI JOIN ids ON ids.target = r.target AND id = row_id
    WHERE op = 'REKEY'
    QUALIFY request_id = min(request_id) OVER (PARTITION BY r.target, row_id)
)
SELECT c.target, row_id AS old_key, new_id AS new_key
FROM counted c ANTI JOIN ids ON ids.target = c.target AND id = new_id
WHERE new_id IS NOT NULL
QUALIFY request_id = min(request_id) OVER (PARTITION BY c.target, new_id)
