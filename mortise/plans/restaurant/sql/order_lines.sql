-- Each order line once, with its amount.
SELECT DISTINCT *, qty::HUGEINT * unit_price_cents AS amount FROM order_items
