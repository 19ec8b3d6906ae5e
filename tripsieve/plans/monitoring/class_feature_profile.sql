-- Each feature's distribution in each class.
-- uses: lake_vectors, feature_positions
SELECT is_anomaly, feature_name, count(*) AS trips, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
    stddev_pop(x) AS stddev_value, median(x) AS median_value
FROM (SELECT is_anomaly, feature_name, features[place] AS x FROM lake_vectors, feature_positions)
GROUP BY ALL
