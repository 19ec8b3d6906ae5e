-- Each feature's part in isolating each flagged trip.
-- uses: trip_verdicts
WITH flagged AS (SELECT * FROM trip_verdicts WHERE is_anomaly),
steps AS (
    SELECT features, feature_no,
        ln(node_size / lead(node_size) OVER (PARTITION BY features, tree_no ORDER BY node_no)) AS gain
    FROM tree_paths SEMI JOIN flagged USING (features)),
gains AS (SELECT features, feature_no, sum(gain) AS gain FROM steps GROUP BY ALL)
SELECT row_id, feature_names[feature_no + 1] AS feature_name, features[feature_no + 1] AS feature_value,
    coalesce(gain, 0) / n_trees AS credit,
    credit / nullif(sum(credit) OVER (PARTITION BY row_id), 0) AS credit_share
FROM (SELECT * FROM flagged, models, range(7) AS positions(feature_no))
LEFT JOIN gains USING (features, feature_no)
