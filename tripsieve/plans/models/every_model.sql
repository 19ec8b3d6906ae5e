-- All stored models.
SELECT * FROM forest_models
