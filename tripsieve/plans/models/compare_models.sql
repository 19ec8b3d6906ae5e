-- How each two models agree on the valid messages.
-- uses: message_vectors as vectors, every_model as models, verdicts
SELECT older.model_id AS older_model, newer.model_id AS newer_model,
    count(*) FILTER (older.is_anomaly AND newer.is_anomaly) AS both_flag,
    count(*) FILTER (older.is_anomaly AND NOT newer.is_anomaly) AS only_older,
    count(*) FILTER (NOT older.is_anomaly AND newer.is_anomaly) AS only_newer,
    count(*) FILTER (NOT older.is_anomaly AND NOT newer.is_anomaly) AS neither_flags,
    avg(abs(older.anomaly_score - newer.anomaly_score)) AS mean_score_gap,
    nullif(corr(older.anomaly_score, newer.anomaly_score), 'NaN') AS score_correlation
FROM vectors JOIN verdicts AS older USING (features) JOIN verdicts AS newer USING (features)
WHERE older.model_id < newer.model_id
GROUP BY ALL
