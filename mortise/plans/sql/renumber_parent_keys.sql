WITH parents AS ({{parent_keys}}),
children AS ({{foreign_key_values}}),
holders AS (
    SELECT table_name, column_name, parent, key FROM children
    UNION ALL
    SELECT parent, 'id', parent, key FROM parents
),
key_maps AS (
    SELECT *, (SELECT greatest(max(key), 999999999999) FROM holders)
        + row_number() OVER (PARTITION BY parent ORDER BY key) AS new_id
    FROM parents
)
SELECT table_name, column_name, count(new_id) AS n_rewritten,
    count(key) - count(new_id) AS n_dangling, max(new_id) AS last_id
FROM holders LEFT JOIN key_maps USING (parent, key)
GROUP BY ALL
