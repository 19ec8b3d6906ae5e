-- The population stability index of each feature.
-- uses: trip_vectors, message_vectors, feature_positions
WITH readings AS (
    SELECT is_base, feature_name, features[place] AS x
    FROM (SELECT true AS is_base, features FROM trip_vectors UNION ALL SELECT false, features FROM message_vectors),
        feature_positions),
totals AS (
    SELECT * EXCLUDE (sorted), [sorted[(k * base_trips + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (
        SELECT feature_name, count(*) FILTER (is_base) AS base_trips, count(*) FILTER (NOT is_base) AS feed_trips,
            avg(x) FILTER (is_base) AS base_mean, avg(x) FILTER (NOT is_base) AS feed_mean,
            list(x ORDER BY x) FILTER (is_base) AS sorted
        FROM readings
        GROUP BY feature_name)
    WHERE base_trips > 0 AND feed_trips > 0),
counts AS (
    SELECT feature_name, len([e FOR e IN edges IF e < x]) AS bin,
        count(*) FILTER (is_base) AS in_base, count(*) FILTER (NOT is_base) AS in_feed
    FROM readings JOIN totals USING (feature_name)
    GROUP BY ALL),
shares AS (
    SELECT *, (coalesce(in_base, 0) + 0.5) / (base_trips + 5) AS base,
        (coalesce(in_feed, 0) + 0.5) / (feed_trips + 5) AS feed
    FROM (SELECT * FROM totals, range(10) AS bins(bin)) LEFT JOIN counts USING (feature_name, bin))
SELECT feature_name, base_trips, feed_trips, base_mean, feed_mean, sum((feed - base) * ln(feed / base)) AS psi
FROM shares
GROUP BY ALL
