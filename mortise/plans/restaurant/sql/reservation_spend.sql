WITH lines AS ({{order_lines}}),
visits AS (
    SELECT r.id AS reservation_id, o.id AS order_id,
        (epoch_us(o.created_at) - epoch_us(r.reserved_at)) // 1000000 AS wait_seconds
    FROM reservations r LEFT JOIN food_orders o ON o.customer_id = r.customer_id
        AND epoch_us(o.created_at) >= epoch_us(r.reserved_at)
        AND epoch_us(o.created_at) <= epoch_us(r.reserved_at + INTERVAL 3 HOUR)
    QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY o.created_at, o.id) = 1
)
SELECT reservation_id, order_id, wait_seconds,
    if(order_id IS NULL, NULL, coalesce(sum(amount), 0))::BIGINT AS spent_cents
FROM visits LEFT JOIN lines USING (order_id)
GROUP BY reservation_id, order_id, wait_seconds
