-- One line per flagged row.
SELECT trip_id, batch_id,
    'Anomaly: trip_id=' || trip_id || regexp_replace(
        printf(' fare=$%.2f distance=%.1fmi duration=%dmin score=%.2f', fare_amount, trip_distance,
            trunc(date_diff('microsecond', pickup_datetime, dropoff_datetime) / 60e6)::BIGINT, anomaly_score),
        '-(0\.0+)([ m]|$)', '\1\2', 'g') AS alert_line
FROM scored_trips
WHERE is_anomaly
