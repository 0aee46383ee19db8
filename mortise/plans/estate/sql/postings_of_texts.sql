-- The postings of a relation texts(_id, field, text), which the including statement defines.
WITH words AS (
    SELECT _id, field,
        unnest(regexp_extract_all(strip_accents(lower(text)), '[\p{L}\p{N}]+')) AS word
    FROM texts
),
terms AS (
    SELECT _id, field,
        regexp_replace(regexp_replace(word, '([^ae])ies$', '\1y'), '([^us])s$', '\1') AS term
    FROM words
    WHERE word NOT IN
        ('a', 'an', 'and', 'at', 'for', 'from', 'in', 'is', 'of', 'on', 'the', 'to', 'with')
)
SELECT term, _id, field, count(*)::INTEGER AS tf,
    sum(count(*)) OVER (PARTITION BY _id, field)::INTEGER AS n_tokens
FROM terms
GROUP BY term, _id, field
