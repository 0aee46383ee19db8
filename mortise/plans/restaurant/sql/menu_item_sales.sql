WITH lines AS ({{order_lines}})
SELECT id, menu_item_id, order_id, qty, unit_price_cents, amount::BIGINT AS amount_cents
FROM lines
WHERE menu_item_id IN (SELECT row_id FROM app_requests WHERE target = 'menu_items' AND op = 'FIND')
