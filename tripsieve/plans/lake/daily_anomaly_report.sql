-- Figures per day and payment type, with subtotals.
SELECT ['day_payment', 'day', 'payment', 'all'][grouping(pickup_day, payment_type) + 1] AS grain,
    pickup_day, payment_type, count(*) AS trips, count(*) FILTER (is_anomaly) AS anomalies,
    anomalies / trips AS anomaly_rate, sum(fare_amount) AS fare_sum,
    coalesce(sum(fare_amount) FILTER (is_anomaly), 0) AS flagged_fare_sum, min(anomaly_score) AS worst_score
FROM (SELECT *, pickup_datetime::DATE AS pickup_day FROM scored_trips)
GROUP BY CUBE (pickup_day, payment_type)
HAVING count(*) > 0
