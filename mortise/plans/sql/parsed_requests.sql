-- Each request once. For a payload that is well formed, kind and text map the dotted path of each
-- value to what sort of value it is and to its text; for any other payload both are null.
WITH sent AS (SELECT DISTINCT * FROM app_requests),
nodes AS (
    SELECT request_id, replace(fullkey[3:], '"_id"', '_id') AS path, type, atom ->> '$' AS text
    FROM sent, json_tree(CASE WHEN json_valid(payload) THEN payload ELSE 'null' END)
),
sorted_nodes AS (
    SELECT *, CASE
        WHEN type LIKE '%BIGINT' AND TRY_CAST(text AS INTEGER) IS NOT NULL THEN 'int'
        WHEN type LIKE '%BIGINT' AND TRY_CAST(text AS BIGINT) IS NOT NULL THEN 'long'
        WHEN type <> 'VARCHAR' THEN lower(type)
        WHEN text SIMILAR TO '[0-9a-f]{24}' THEN 'string id'
        WHEN TRY_CAST(text AS TIMESTAMP) IS NULL OR text[12:13] = '24' THEN 'string'
        WHEN text SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{3})?Z' THEN 'string instant'
        WHEN text SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d' THEN 'string wall time'
        WHEN text SIMILAR TO '\d{4}-\d\d-\d\d' THEN 'string day'
        ELSE 'string'
    END AS kind
    FROM nodes
),
well_formed AS (
    SELECT request_id, list(path) AS paths, list(kind) AS kinds, list(text) AS texts
    FROM sorted_nodes
    GROUP BY request_id
    HAVING bool_or(path = '' AND kind = 'object') AND count(*) = count(DISTINCT path)
)
SELECT sent.*, paths IS NULL AS malformed, map(paths, kinds) AS kind, map(paths, texts) AS text
FROM sent LEFT JOIN well_formed USING (request_id)
