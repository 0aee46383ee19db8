WITH contents AS (
    SELECT DISTINCT order_id, menu_item_id AS item FROM order_items
    WHERE order_id IS NOT NULL AND menu_item_id IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY item) AS n FROM contents)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS n_orders,
    count(*) * (SELECT count(DISTINCT order_id) FROM contents) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.item < b.item
GROUP BY a.item, b.item, a.n, b.n
HAVING count(*) >= 3
