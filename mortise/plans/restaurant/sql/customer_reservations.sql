SELECT id, customer_id, reserved_at, party_size, status,
    row_number() OVER (PARTITION BY customer_id ORDER BY reserved_at, id)::INTEGER AS position
FROM (SELECT DISTINCT * FROM reservations)
WHERE customer_id IN (SELECT row_id FROM app_requests WHERE target = 'diners' AND op = 'FIND')
    AND reserved_at >= TIMESTAMP '2025-07-01' AND reserved_at < TIMESTAMP '2025-09-01'
