-- Each vendor's days beside the seven days before.
WITH days AS (
    SELECT vendor_id, pickup_datetime::DATE AS pickup_day, count(*) AS trips, count(*) FILTER (is_anomaly) AS anomalies
    FROM scored_trips
    GROUP BY ALL)
SELECT today.*,
    coalesce(sum(earlier.trips), 0)::BIGINT AS prior_trips,
    coalesce(sum(earlier.anomalies), 0)::BIGINT AS prior_anomalies,
    prior_anomalies / nullif(prior_trips, 0) AS prior_rate,
    today.anomalies >= 3 AND today.anomalies * prior_trips > 2 * prior_anomalies * today.trips AS is_spike
FROM days AS today
LEFT JOIN days AS earlier
  ON earlier.vendor_id IS NOT DISTINCT FROM today.vendor_id AND today.pickup_day - earlier.pickup_day BETWEEN 1 AND 7
GROUP BY today.vendor_id, today.pickup_day, today.trips, today.anomalies
