-- A stored forest loaded back from its model folder equals the stored node table (DuckDB dialect).
SELECT * FROM saved_forest_nodes
