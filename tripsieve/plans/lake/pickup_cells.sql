-- The rows that start in the service area, with their grid cell.
SELECT *, floor(pickup_longitude * 1000)::BIGINT AS cell_x, floor(pickup_latitude * 1000)::BIGINT AS cell_y
FROM scored_trips
WHERE pickup_longitude BETWEEN -74.02 AND -73.93 AND pickup_latitude BETWEEN 40.68 AND 40.85
