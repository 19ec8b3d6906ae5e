-- The fares far from their route's median.
-- uses: pickup_cells
SELECT trip_id, pickup_datetime, fare_amount, is_anomaly, route_trips, route_median,
    fare_amount / route_median AS fare_ratio
FROM (
    SELECT *, count(*) OVER route AS route_trips,
        (quantile_disc(fare_amount, 0.5) OVER route - quantile_disc(-fare_amount, 0.5) OVER route) / 2 AS route_median
    FROM pickup_cells
    WHERE dropoff_longitude BETWEEN -74.02 AND -73.93 AND dropoff_latitude BETWEEN 40.68 AND 40.85
    WINDOW route AS (PARTITION BY floor(pickup_longitude * 100), floor(pickup_latitude * 100),
        floor(dropoff_longitude * 100), floor(dropoff_latitude * 100)))
WHERE route_trips >= 5 AND route_median > 0 AND (fare_amount > 2 * route_median OR fare_amount < route_median / 2)
