-- Clients above the linearly interpolated 90th percentile of autoencoder errors (DuckDB dialect).
-- Uses autoencoder_scores.
WITH cut AS (SELECT quantile_cont(anomaly_score, 0.9) AS threshold FROM autoencoder_scores)
SELECT ip, anomaly_score, cut.threshold, anomaly_score > cut.threshold AS is_anomaly
FROM autoencoder_scores CROSS JOIN cut
