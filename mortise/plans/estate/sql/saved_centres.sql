-- The sound radius searches.
SELECT request_id, TRY_CAST(text['near[0]'] AS DOUBLE) AS longitude,
    TRY_CAST(text['near[1]'] AS DOUBLE) AS latitude,
    coalesce(TRY_CAST(text['max_m'] AS DOUBLE), 5000) AS max_m
FROM ({{parsed_requests}})
WHERE target = 'listings' AND op = 'FIND' AND kind['near[2]'] IS NULL
    AND kind['near[0]'] IN ('int', 'long', 'double') AND abs(longitude) <= 180
    AND kind['near[1]'] IN ('int', 'long', 'double') AND abs(latitude) <= 90
    AND coalesce(kind['max_m'], 'null') IN ('null', 'int', 'long', 'double')
