-- Each scored row is on the topic of its class, keyed by its id.
SELECT if(is_anomaly, 'taxi.anomalies', 'taxi.normal') AS topic, trip_id AS msg_key, * FROM scored_trips
