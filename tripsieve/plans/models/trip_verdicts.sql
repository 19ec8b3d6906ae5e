-- The newest model's verdict on each valid trip.
-- uses: trip_vectors as vectors, newest_model as models, verdicts
SELECT row_id, is_anomaly, anomaly_score, features FROM vectors JOIN verdicts USING (features)
