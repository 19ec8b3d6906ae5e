-- The valid trips that have a decided label.
-- uses: trip_vectors
SELECT * FROM trip_vectors JOIN trip_labels USING (row_id) WHERE label IS NOT NULL
