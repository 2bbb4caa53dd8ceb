-- Clients scored and requests reported by a stored-forest run (DuckDB dialect). Uses forest_scores.
SELECT
    CAST(count(*) AS BIGINT) AS n_ips,
    CAST(coalesce(sum(total_requests) FILTER (WHERE is_anomaly), 0) AS BIGINT) AS n_anomalous_requests
FROM forest_scores
