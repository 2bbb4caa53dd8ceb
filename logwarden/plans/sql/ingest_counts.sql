-- One-row ingest summary (DuckDB dialect). Uses parse_access_log.
SELECT
    (SELECT CAST(count(*) AS BIGINT) FROM access_lines) AS n_deliveries,
    CAST(count(*) AS BIGINT) AS n_lines,
    CAST(count(ip) AS BIGINT) AS n_matched,
    CAST(count("timestamp") AS BIGINT) AS n_valid,
    CAST(count(DISTINCT CASE WHEN "timestamp" IS NOT NULL THEN ip END) AS BIGINT) AS n_ips
FROM parse_access_log
