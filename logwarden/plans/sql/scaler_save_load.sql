-- A stored scaler loaded back from its model folder equals the stored scaler (DuckDB dialect).
SELECT * FROM saved_scaler
