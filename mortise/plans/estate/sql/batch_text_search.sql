WITH requests AS ({{parsed_requests}}),
postings AS ({{text_postings}}),
texts AS (
    SELECT DISTINCT text['search'] AS _id, 'search' AS field, text['search'] AS text
    FROM requests
    WHERE target = 'listings' AND op = 'FIND' AND kind['search'] LIKE 'string%'
),
wanted AS ({{postings_of_texts}}),
scores AS (
    SELECT wanted._id AS search, p._id, sum(0.5 + 0.5 * p.tf::DOUBLE / p.n_tokens) AS score
    FROM wanted JOIN postings p USING (term)
    GROUP BY ALL
)
SELECT search,
    row_number() OVER (PARTITION BY search ORDER BY round(score, 9) DESC, _id)::INTEGER AS position,
    _id, score
FROM scores
QUALIFY position <= 10
