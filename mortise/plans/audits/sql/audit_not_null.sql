WITH cells AS ({{landed_cells}})
SELECT table_name, row_id, column_name
FROM cells
WHERE value IS NULL
    AND column_name NOT IN ('email', 'table_number', 'instructor_id', 'schedule', 'room', 'grade')
