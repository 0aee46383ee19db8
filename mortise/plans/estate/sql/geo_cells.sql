WITH points AS ({{listing_points}})
SELECT _id, longitude, latitude, floor(longitude / 0.0625)::INTEGER AS cell_x,
    floor(latitude / 0.0625)::INTEGER AS cell_y
FROM points
