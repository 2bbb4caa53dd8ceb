-- Every valid request of a client the stored autoencoder flags (DuckDB dialect).
-- Uses valid_requests, autoencoder_scores.
SELECT v.*, s.anomaly_score, s.is_anomaly
FROM valid_requests v
JOIN autoencoder_scores s USING (ip)
WHERE s.is_anomaly
