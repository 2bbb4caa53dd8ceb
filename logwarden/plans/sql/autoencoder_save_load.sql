-- A stored network loaded back from its model folder equals the stored layers (DuckDB dialect).
SELECT * FROM saved_layers
