-- Where the valid messages land in the newest model.
-- uses: message_verdicts
SELECT tree_no, node_no, node_size / sample_size AS training_share,
    count(is_anomaly) AS feed_trips,
    count(*) FILTER (is_anomaly) AS feed_anomalies,
    feed_trips / (SELECT nullif(count(*), 0) FROM vectors) AS feed_share
FROM forest_nodes
JOIN models USING (model_id)
LEFT JOIN (SELECT tree_no, node_no, is_anomaly FROM message_verdicts JOIN path_lengths USING (features))
    USING (tree_no, node_no)
WHERE feature_no IS NULL OR split_value IS NULL
GROUP BY tree_no, node_no, training_share
