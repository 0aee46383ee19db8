WITH parents AS ({{parent_keys}}),
children AS ({{foreign_key_values}})
SELECT table_name, row_id, column_name, key AS missing_id
FROM children ANTI JOIN parents USING (parent, key)
WHERE key IS NOT NULL
