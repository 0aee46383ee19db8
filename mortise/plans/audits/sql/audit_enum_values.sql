WITH spellings(table_name, id, raw_value, members) AS (
    SELECT 'menu_items', id, category, ['APPETIZER', 'MAIN', 'DESSERT', 'DRINK'] FROM menu_items
    UNION
    SELECT 'reservations', id, status, ['BOOKED', 'SEATED', 'CANCELLED', 'COMPLETED']
    FROM reservations
    UNION
    SELECT 'food_orders', id, status, ['OPEN', 'PAID', 'CANCELLED'] FROM food_orders
)
SELECT table_name, raw_value,
    members[list_position(members, upper(strip_accents(raw_value)))] AS stored_value,
    count(*) AS n_rows, min(id) AS first_id
FROM spellings
WHERE raw_value IS NOT NULL
GROUP BY ALL
