SELECT _id, title, description, price, address.city AS city, address.postal_code AS postal_code,
    location.coordinates[1] AS longitude, location.coordinates[2] AS latitude,
    len(amenities)::INTEGER AS n_amenities, len(images)::INTEGER AS n_images, created_at, updated_at
FROM listings
