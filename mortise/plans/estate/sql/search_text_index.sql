WITH matches AS ({{search_properties}})
SELECT _id, title, status, price, score FROM matches
