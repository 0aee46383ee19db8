SELECT DISTINCT r.id, d.name, r.reserved_at, r.party_size, r.status
FROM reservations r, diners d
WHERE r.customer_id = d.id AND r.reserved_at::DATE = DATE '2025-08-22'
