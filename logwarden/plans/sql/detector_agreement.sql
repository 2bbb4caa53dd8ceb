-- Stored forest and stored autoencoder verdicts per client (DuckDB dialect).
-- Uses forest_scores, autoencoder_scores.
SELECT
    f.ip,
    f.anomaly_score AS forest_score,
    f.is_anomaly AS forest_flag,
    a.anomaly_score AS autoencoder_score,
    a.is_anomaly AS autoencoder_flag
FROM forest_scores f
JOIN autoencoder_scores a USING (ip)
