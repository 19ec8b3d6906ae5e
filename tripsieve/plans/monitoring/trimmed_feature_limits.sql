-- Three-sigma trimming, done literally on each feature's list of values.
-- uses: trip_vectors, feature_positions
WITH RECURSIVE trims AS (
    SELECT feature_name, 0 AS step, count(*) AS total, list(features[place]) AS remaining
    FROM trip_vectors, feature_positions
    GROUP BY feature_name
    UNION ALL
    SELECT feature_name, step + 1, total, fewer
    FROM (
        SELECT *, [x FOR x IN remaining IF abs(x - mean) <= 3 * deviation] AS fewer
        FROM (SELECT *, list_avg(remaining) AS mean, list_stddev_pop(remaining) AS deviation FROM trims))
    WHERE step < 30 AND len(fewer) < len(remaining) AND list_min(remaining) < list_max(remaining))
SELECT feature_name, step AS rounds, len(remaining) AS kept, total - kept AS removed, list_avg(remaining) AS mean_value,
    list_stddev_pop(remaining) AS stddev_value, list_min(remaining) AS min_value, list_max(remaining) AS max_value
FROM trims
QUALIFY step = max(step) OVER (PARTITION BY feature_name)
