-- An export holds exactly the valid trips.
-- uses: validate_trips
SELECT * EXCLUDE (row_id) FROM validate_trips
