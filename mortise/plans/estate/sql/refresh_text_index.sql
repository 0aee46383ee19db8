WITH old_index AS ({{text_postings}}),
edited AS ({{update_listings}}),
texts AS (
    SELECT _id, unnest(['title', 'description']) AS field, unnest([title, description]) AS text
    FROM edited
),
new_index AS ({{postings_of_texts}})
SELECT term, _id, field,
    CASE WHEN o.tf IS NULL THEN 'added' WHEN n.tf IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    n.tf, n.n_tokens
FROM old_index o FULL JOIN new_index n USING (term, _id, field)
WHERE o.tf IS DISTINCT FROM n.tf OR o.n_tokens IS DISTINCT FROM n.n_tokens
