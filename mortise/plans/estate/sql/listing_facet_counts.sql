SELECT grouping(status, type, city)::INTEGER AS level, status, type, city, count(*) AS n_listings,
    min(price) FILTER (isfinite(price) AND price >= 0) AS min_price,
    max(price) FILTER (isfinite(price) AND price >= 0) AS max_price
FROM (SELECT status, type, address.city AS city, price FROM listings)
GROUP BY CUBE (status, type, city)
HAVING count(*) > 0
