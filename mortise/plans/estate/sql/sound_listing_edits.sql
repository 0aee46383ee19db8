-- The edits of listings whose values keep every rule.
FROM ({{parsed_requests}})
WHERE target = 'listings' AND op = 'UPDATE' AND kind['_id'] LIKE 'string%'
    AND coalesce(kind['title'], 'string') LIKE 'string%'
    AND coalesce(kind['description'], 'string') LIKE 'string%'
    AND (kind['status'] IS NULL OR text['status'] IN ('FOR_SALE', 'SOLD', 'FOR_RENT', 'RENTED'))
    AND (kind['price'] IS NULL
        OR kind['price'] IN ('int', 'long', 'double')
        AND TRY_CAST(text['price'] AS DOUBLE) >= 0)
