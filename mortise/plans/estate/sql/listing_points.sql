-- The listings with a valid point.
SELECT *, location.coordinates[1] AS longitude, location.coordinates[2] AS latitude
FROM listings
WHERE location.type = 'Point' AND len(location.coordinates) = 2
    AND abs(longitude) <= 180 AND abs(latitude) <= 90
