-- Every valid request with its client's forest score and flag (DuckDB dialect).
-- Uses valid_requests, forest_scores.
SELECT v.*, s.anomaly_score, s.is_anomaly
FROM valid_requests v
JOIN forest_scores s USING (ip)
