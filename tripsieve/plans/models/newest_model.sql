-- The model with the highest id.
SELECT * FROM forest_models ORDER BY model_id DESC LIMIT 1
