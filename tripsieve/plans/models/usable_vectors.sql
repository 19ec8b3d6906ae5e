-- The feature rows with seven finite values.
SELECT * FROM feature_rows WHERE len(features) = 7 AND len([x FOR x IN features IF isfinite(x)]) = 7
