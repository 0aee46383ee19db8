SELECT _id, title, price, bedrooms, address.city AS city
FROM listings
WHERE status = 'FOR_SALE' AND type = 'HOUSE' AND price BETWEEN 100000 AND 300000
