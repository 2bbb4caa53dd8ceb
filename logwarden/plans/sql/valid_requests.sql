-- Parsed requests with a usable timestamp (DuckDB dialect). Uses parse_access_log.
SELECT * FROM parse_access_log WHERE "timestamp" IS NOT NULL
