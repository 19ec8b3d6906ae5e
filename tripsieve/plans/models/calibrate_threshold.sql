-- Each model's threshold, set anew on the valid trips.
-- uses: trip_vectors as vectors, every_model as models, verdicts
WITH sorted AS (
    SELECT model_id, list(anomaly_score ORDER BY anomaly_score) AS scores
    FROM vectors JOIN verdicts USING (features)
    GROUP BY model_id),
placed AS (
    SELECT model_id, threshold, coalesce(scores, []) AS scores, contamination * (len(scores) - 1) AS place,
        scores[floor(place)::BIGINT + 1] AS below, scores[ceil(place)::BIGINT + 1] AS above,
        below + (above - below) * (place - floor(place)) AS new_threshold
    FROM models LEFT JOIN sorted USING (model_id))
SELECT model_id, len(scores) AS trips, threshold AS stored_threshold, new_threshold,
    len([s FOR s IN scores IF s < threshold]) AS flagged_before,
    len([s FOR s IN scores IF s < new_threshold]) AS flagged_after
FROM placed
