-- Every order after the partial updates that are not ignored.
WITH requests AS ({{parsed_requests}}),
changes AS (
    SELECT row_id AS id, count(*) AS n, max(sent_at) AS updated_at,
        last(upper(strip_accents(text['status'])) ORDER BY sent_at, request_id)
            FILTER (kind['status'] IS NOT NULL) AS new_status,
        last([text['table_number']::INTEGER] ORDER BY sent_at, request_id)
            FILTER (kind['table_number'] IS NOT NULL) AS new_table
    FROM requests
    WHERE target = 'food_orders' AND op = 'UPDATE' AND NOT malformed
        AND (kind['status'] IS NULL
            OR upper(strip_accents(text['status'])) IN ('OPEN', 'PAID', 'CANCELLED'))
        AND coalesce(kind['table_number'], 'null') IN ('int', 'null')
    GROUP BY row_id
)
SELECT id, coalesce(new_status, status) AS status,
    if(new_table IS NULL, table_number, new_table[1]) AS table_number,
    coalesce(n, 0) AS n_updates, updated_at
FROM food_orders LEFT JOIN changes USING (id)
