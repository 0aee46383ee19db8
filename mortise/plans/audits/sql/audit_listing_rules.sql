SELECT _id, path, rule
FROM listings, LATERAL (VALUES
    ('title', 'required', title IS NULL),
    ('type', 'required', type IS NULL),
    ('status', 'required', status IS NULL),
    ('price', 'required', price IS NULL),
    ('address', 'required', address IS NULL),
    ('location', 'required', location IS NULL),
    ('agent_id', 'required', agent_id IS NULL),
    ('created_at', 'required', created_at IS NULL),
    ('address.street', 'required', address IS NOT NULL AND address.street IS NULL),
    ('address.city', 'required', address IS NOT NULL AND address.city IS NULL),
    ('address.state', 'required', address IS NOT NULL AND address.state IS NULL),
    ('address.country', 'required', address IS NOT NULL AND address.country IS NULL),
    ('location.type', 'required', location IS NOT NULL AND location.type IS NULL),
    ('location.coordinates', 'required', location IS NOT NULL AND location.coordinates IS NULL),
    ('type', 'enum', type NOT IN ('HOUSE', 'APARTMENT', 'LAND', 'COMMERCIAL')),
    ('status', 'enum', status NOT IN ('FOR_SALE', 'SOLD', 'FOR_RENT', 'RENTED')),
    ('location.type', 'enum', location.type <> 'Point'),
    ('bedrooms', 'minimum', bedrooms < 0),
    ('bathrooms', 'minimum', bathrooms < 0),
    ('area_sqft', 'minimum', area_sqft < 0),
    ('price', 'minimum', price < 0),
    ('amenities', 'items', list_count(amenities) < len(amenities)),
    ('images', 'items', list_count(images) < len(images)),
    ('location.coordinates', 'items', list_count(location.coordinates) < len(location.coordinates)),
    ('location.coordinates', 'size', len(location.coordinates) <> 2),
    ('location.coordinates', 'range', len(location.coordinates) = 2
        AND list_count(location.coordinates) = 2
        AND (abs(location.coordinates[1]) > 180 OR abs(location.coordinates[2]) > 90))
) checks(path, rule, broken)
WHERE broken
