-- The verdicts of the first so many trees beside those of all.
-- uses: trip_verdicts
WITH shortened AS (
    SELECT features, tree_count, -pow(2, -sum(path_length)::DOUBLE / sum(usual_length)) AS short,
        short < threshold AS short_flag
    FROM (SELECT *, dense_rank() OVER (ORDER BY tree_no) AS place FROM path_lengths)
    JOIN unnest([10, 25, 50, 75]) AS counts(tree_count) ON place <= tree_count
    GROUP BY features, tree_count, threshold)
SELECT tree_count, count(*) AS trips, count(*) FILTER (short_flag) AS flagged,
    count(*) FILTER (short_flag <> is_anomaly) AS flips,
    avg(abs(short - anomaly_score)) AS mean_gap,
    max(abs(short - anomaly_score)) AS max_gap
FROM trip_verdicts JOIN shortened USING (features)
GROUP BY tree_count
