SELECT _id, title, type, status, price, address.street AS street, address.postal_code AS postal_code
FROM listings
WHERE address.city = 'Quorvane'
