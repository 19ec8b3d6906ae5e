-- The connected sets of cells with alerts, by transitive closure.
-- uses: pickup_cells
WITH RECURSIVE alerts AS (
    SELECT *, {hour: date_trunc('hour', pickup_datetime), x: cell_x, y: cell_y} AS cell
    FROM pickup_cells
    WHERE is_anomaly),
occupied AS (SELECT DISTINCT cell FROM alerts),
touching AS (
    SELECT a.cell, b.cell AS neighbour
    FROM occupied AS a
    JOIN occupied AS b ON b.cell.hour BETWEEN a.cell.hour - INTERVAL 1 HOUR AND a.cell.hour + INTERVAL 1 HOUR
    WHERE abs(a.cell.x - b.cell.x) <= 1 AND abs(a.cell.y - b.cell.y) <= 1),
reached AS (
    SELECT cell AS origin, cell FROM occupied
    UNION
    SELECT origin, neighbour FROM reached JOIN touching USING (cell) WHERE neighbour > origin)
SELECT origin.hour AS first_hour, origin.x AS cell_x, origin.y AS cell_y, max(cell.hour) AS last_hour,
    count(DISTINCT cell) AS cells, count(DISTINCT (trip_id, pickup_datetime)) AS alerts,
    min(anomaly_score) AS worst_score
FROM alerts JOIN (SELECT cell, min(origin) AS origin FROM reached GROUP BY cell) USING (cell)
GROUP BY origin
