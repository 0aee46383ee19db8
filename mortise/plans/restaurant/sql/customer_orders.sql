SELECT id, customer_id, created_at, status, table_number,
    row_number() OVER (PARTITION BY customer_id ORDER BY created_at, id)::INTEGER AS position
FROM food_orders
WHERE customer_id IN (SELECT row_id FROM app_requests WHERE target = 'diners' AND op = 'FIND')
    AND created_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00'
    AND created_at < TIMESTAMPTZ '2025-09-01 00:00:00+00'
