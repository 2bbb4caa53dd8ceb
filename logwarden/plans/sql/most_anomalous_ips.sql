-- The twenty clients with the lowest forest scores, ranked (DuckDB dialect). Uses forest_scores.
SELECT
    CAST(row_number() OVER (ORDER BY anomaly_score, ip) AS INTEGER) AS rank,
    ip,
    anomaly_score,
    is_anomaly,
    total_requests
FROM forest_scores
ORDER BY anomaly_score, ip
LIMIT 20
