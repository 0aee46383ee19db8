WITH postings AS ({{text_postings}})
SELECT _id, title, status, price, count(DISTINCT term)::INTEGER AS matched_terms,
    sum(0.5 + 0.5 * tf::DOUBLE / n_tokens) AS score
FROM postings JOIN listings USING (_id)
WHERE term IN ('garden', 'modern')
GROUP BY ALL
