-- The cells with flagged rows, and their surroundings.
-- uses: pickup_cells
WITH cells AS (
    SELECT cell_x, cell_y, count(*) AS trips, count(*) FILTER (is_anomaly) AS anomalies FROM pickup_cells GROUP BY ALL)
SELECT cell.*, sum(near.trips)::BIGINT AS near_trips, sum(near.anomalies)::BIGINT AS near_anomalies,
    near_anomalies / near_trips AS near_rate
FROM cells AS cell
JOIN cells AS near ON abs(near.cell_x - cell.cell_x) <= 1 AND abs(near.cell_y - cell.cell_y) <= 1
WHERE cell.anomalies > 0
GROUP BY cell.cell_x, cell.cell_y, cell.trips, cell.anomalies
