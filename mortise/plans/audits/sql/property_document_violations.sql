WITH requests AS ({{parsed_requests}}),
inserts AS (FROM requests WHERE target = 'listings' AND op = 'INSERT'),
fields(parent, path, required, kinds, members, item_kinds) AS (VALUES
    ('', '_id', false, 'string id', NULL, NULL),
    ('', 'title', true, 'string.*', NULL, NULL),
    ('', 'description', false, 'string.*', NULL, NULL),
    ('', 'type', true, NULL, 'HOUSE|APARTMENT|LAND|COMMERCIAL', NULL),
    ('', 'status', true, NULL, 'FOR_SALE|SOLD|FOR_RENT|RENTED', NULL),
    ('', 'bedrooms', false, 'int|null', NULL, NULL),
    ('', 'bathrooms', false, 'int|null', NULL, NULL),
    ('', 'area_sqft', false, 'int|null', NULL, NULL),
    ('', 'price', true, 'int|long|double', NULL, NULL),
    ('', 'amenities', false, 'array|null', NULL, 'string.*'),
    ('', 'images', false, 'array|null', NULL, 'string.*'),
    ('', 'address', true, 'object', NULL, NULL),
    ('address', 'address.street', true, 'string.*', NULL, NULL),
    ('address', 'address.city', true, 'string.*', NULL, NULL),
    ('address', 'address.state', true, 'string.*', NULL, NULL),
    ('address', 'address.postal_code', false, 'string.*|null', NULL, NULL),
    ('address', 'address.country', true, 'string.*', NULL, NULL),
    ('', 'location', true, 'object', NULL, NULL),
    ('location', 'location.type', true, NULL, 'Point', NULL),
    ('location', 'location.coordinates', true, 'array', NULL, 'double'),
    ('', 'agent_id', true, 'string id', NULL, NULL),
    ('', 'created_at', true, 'string instant', NULL, NULL),
    ('', 'updated_at', false, 'string instant|null', NULL, NULL)
),
checks AS (
    SELECT request_id, path, unnest([
        if(required AND kind[path] IS NULL, 'required', NULL),
        if(kind[path] IS NOT NULL AND coalesce(text[path], '') NOT SIMILAR TO members,
            'enum', NULL),
        if(kind[path] NOT SIMILAR TO kinds, 'type', NULL),
        if(kinds LIKE 'int%' AND kind[path] IN ('int', 'long', 'double')
            AND TRY_CAST(text[path] AS DOUBLE) < 0, 'minimum', NULL),
        if(list_bool_or([
            entry.key SIMILAR TO path || '\[\d+\]' AND entry.value NOT SIMILAR TO item_kinds
            FOR entry IN map_entries(kind) IF starts_with(entry.key, path || '[')
        ]), 'items', NULL),
        if(path = 'location.coordinates' AND kind[path] = 'array'
            AND (kind[path || '[1]'] IS NULL OR kind[path || '[2]'] IS NOT NULL), 'size', NULL),
        if(path = 'location.coordinates' AND kind[path || '[2]'] IS NULL
            AND kind[path || '[0]'] IN ('int', 'long', 'double')
            AND kind[path || '[1]'] IN ('int', 'long', 'double')
            AND (abs(TRY_CAST(text[path || '[0]'] AS DOUBLE)) > 180
                OR abs(TRY_CAST(text[path || '[1]'] AS DOUBLE)) > 90), 'range', NULL)
    ]) AS rule
    FROM inserts JOIN fields ON kind[parent] = 'object'
)
FROM checks WHERE rule IS NOT NULL
UNION ALL
SELECT request_id, '$', 'malformed' FROM inserts WHERE malformed
