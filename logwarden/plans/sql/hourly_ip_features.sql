-- Profiles per client IP and UTC clock hour (DuckDB dialect). Uses parse_access_log.
WITH hourly AS (
    SELECT *, to_timestamp(floor(epoch("timestamp") / 3600) * 3600)::TIMESTAMP AS window_start
    FROM parse_access_log
    WHERE "timestamp" IS NOT NULL
)
SELECT
    ip,
    window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    CAST(count(*) AS BIGINT) AS total_requests,
    avg(CASE WHEN status >= 400 THEN 1 WHEN status IS NOT NULL THEN 0 END) AS error_rate,
    CAST(count(DISTINCT path) AS BIGINT) AS unique_paths,
    avg(size) AS avg_size,
    CAST(count(DISTINCT method) AS BIGINT) AS methods,
    min("timestamp") AS first_seen,
    max("timestamp") AS last_seen,
    CAST(epoch(max("timestamp")) - epoch(min("timestamp")) + 1 AS BIGINT) AS duration_sec,
    count(*) / (epoch(max("timestamp")) - epoch(min("timestamp")) + 2) AS requests_per_sec
FROM hourly
GROUP BY ip, window_start
