WITH requests AS ({{parsed_requests}}),
inserts AS (FROM requests WHERE target = 'food_orders' AND op = 'INSERT'),
items AS (
    SELECT request_id, TRY_CAST(text[path || '.menu_item_id'] AS BIGINT) AS dish,
        TRY_CAST(text[path || '.unit_price_cents'] AS HUGEINT) AS price,
        price * TRY_CAST(text[path || '.qty'] AS INTEGER) AS amount,
        kind[path || '.menu_item_id'] IN ('int', 'long') AND kind[path || '.qty'] = 'int'
            AND kind[path || '.unit_price_cents'] IN ('int', 'long') AS typed
    FROM (SELECT *, unnest(map_keys(kind)) AS path FROM inserts)
    WHERE path SIMILAR TO 'items\[\d+\]'
),
baskets AS (
    SELECT request_id, count(*) AS n, sum(amount) AS total,
        bool_and((typed AND dish IN (SELECT id FROM menu_items)
            AND price BETWEEN 0 AND 4294967295 AND amount >= 0) IS TRUE)
            AND count(DISTINCT dish) = count(*) AND sum(amount) <= 4294967295 AS sound
    FROM items
    GROUP BY request_id
),
stored AS (
    SELECT request_id,
        (SELECT coalesce(max(id), 0) FROM food_orders) + row_number() OVER receipt AS order_id,
        coalesce(n, 0)::INTEGER AS n_items,
        ((SELECT coalesce(max(id), 0) FROM order_items) + sum(n) OVER receipt - n + 1)::BIGINT
            AS first_item_id,
        coalesce(total, 0)::BIGINT AS subtotal_cents
    FROM inserts LEFT JOIN baskets USING (request_id)
    WHERE kind['customer_id'] IN ('int', 'long')
        AND TRY_CAST(text['customer_id'] AS BIGINT) IN (SELECT id FROM diners)
        AND coalesce(kind['table_number'], 'null') IN ('int', 'null')
        AND coalesce(kind['items'], 'array') = 'array' AND coalesce(sound, true)
    WINDOW receipt AS (ORDER BY request_id)
)
SELECT request_id, order_id IS NOT NULL AS accepted, order_id, n_items, first_item_id,
    subtotal_cents
FROM inserts LEFT JOIN stored USING (request_id)
