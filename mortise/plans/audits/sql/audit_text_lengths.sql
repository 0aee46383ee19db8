WITH lengths(table_name, row_id, column_name, n_chars, max_chars) AS (
    SELECT 'diners', id, 'name', length(name)::INTEGER, 200 FROM diners
    UNION ALL SELECT 'diners', id, 'phone', length(phone)::INTEGER, 20 FROM diners
    UNION ALL SELECT 'diners', id, 'email', length(email)::INTEGER, 255 FROM diners
    UNION ALL SELECT 'menu_items', id, 'name', length(name)::INTEGER, 255 FROM menu_items
)
SELECT * FROM lengths WHERE n_chars > max_chars
