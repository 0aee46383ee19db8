WITH nearby AS ({{nearby_properties}}),
matches AS ({{search_properties}})
SELECT _id, matches.title, matches.price, matched_terms, distance_m
FROM matches JOIN nearby USING (_id)
WHERE status IN ('FOR_SALE', 'FOR_RENT')
