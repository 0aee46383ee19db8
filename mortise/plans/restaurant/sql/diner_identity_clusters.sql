WITH RECURSIVE contacts AS (
    SELECT id, regexp_replace(phone, '[^0-9]', '', 'g') AS contact FROM diners
    WHERE regexp_matches(phone, '[1-9]')
    UNION ALL
    SELECT id, lower(trim(email, ' ')) FROM diners WHERE contains(email, '@')
),
links AS (SELECT a.id AS a, b.id AS b FROM contacts a JOIN contacts b USING (contact)),
reached(id, origin) AS (
    SELECT id, id FROM diners
    UNION
    SELECT b, origin FROM reached JOIN links ON a = id WHERE origin < b
)
SELECT id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY id
