-- The card trips per day.
SELECT pickup_datetime::DATE AS pickup_day, count(*) AS trips, count(*) FILTER (is_anomaly) AS anomalies,
    sum(fare_amount) AS fare_sum, sum(tip_amount) AS tip_sum
FROM scored_trips
WHERE payment_type = 'card'
GROUP BY ALL
