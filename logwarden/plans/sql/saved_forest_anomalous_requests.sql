-- Every valid request of a client the stored forest flags (DuckDB dialect).
-- Uses valid_requests, forest_scores.
SELECT v.*, s.anomaly_score, s.is_anomaly
FROM valid_requests v
JOIN forest_scores s USING (ip)
WHERE s.is_anomaly
