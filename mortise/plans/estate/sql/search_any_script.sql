WITH texts AS (
    SELECT unnest(['庭園', '駐車場 家', '庭園のある家', '静かな家', '園駐', 'САД αυλη',
        'jardin حديقة 二階建て']) AS text, NULL AS id
    UNION ALL
    SELECT unnest([title, description]), id FROM partner_listings
),
words AS (
    SELECT text, id, unnest(regexp_extract_all(
        regexp_replace(strip_accents(lower(text)), '[\x{3005}-\x{9FFF}]+', ' \0 ', 'g'),
        '[\pL\pN]+')) AS word
    FROM texts
),
hits AS (
    SELECT asked.text AS search, id, asked.word, if(
        unicode(asked.word) BETWEEN 12293 AND 40959,
        len([n FOR n IN range(length(own.word)) IF starts_with(own.word[n + 1:], asked.word)]),
        (own.word = asked.word)::INT) AS n
    FROM (SELECT DISTINCT text, word FROM words WHERE id IS NULL) asked
    JOIN words own ON id IS NOT NULL AND contains(own.word, asked.word)
)
SELECT search, id, count(DISTINCT word)::INT AS matched_words, sum(n)::BIGINT AS n_hits
FROM hits
WHERE n > 0
GROUP BY search, id
