-- The scored valid trips per month and payment type.
-- uses: trip_verdicts
SELECT date_trunc('month', pickup_datetime)::DATE AS pickup_month, nullif(payment_type, '') AS payment_type,
    count(*) AS trips, count(*) FILTER (is_anomaly) AS anomalies, avg(anomaly_score) AS mean_score
FROM validate_trips JOIN trip_verdicts USING (row_id)
GROUP BY ALL
