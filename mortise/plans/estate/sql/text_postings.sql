WITH texts AS (
    SELECT _id, unnest(['title', 'description']) AS field, unnest([title, description]) AS text
    FROM listings
)
FROM ({{postings_of_texts}})
