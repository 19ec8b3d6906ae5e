-- Each model's score and flag for each distinct list.
-- uses: path_lengths
SELECT features, model_id,
    -pow(2, -sum(path_length)::DOUBLE / count(*) / any_value(usual_length)) AS anomaly_score,
    anomaly_score < threshold AS is_anomaly
FROM path_lengths
GROUP BY features, model_id, threshold
