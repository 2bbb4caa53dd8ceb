-- Features of clients the stored autoencoder flags, by their share in the error (DuckDB dialect).
-- Uses feature_matrix, autoencoder_reconstruction, autoencoder_scores.
WITH parts AS (
    SELECT
        r.ip,
        s.feature_idx,
        s.feature,
        CAST(m.features[s.feature_idx + 1] AS DOUBLE) AS value,
        r.reconstruction[s.feature_idx + 1] * s.scale + s.mean AS expected,
        (r.scaled[s.feature_idx + 1] - r.reconstruction[s.feature_idx + 1]) ^ 2 AS error
    FROM autoencoder_reconstruction r
    JOIN feature_matrix m ON m.ip = r.ip
    JOIN autoencoder_scores a ON a.ip = r.ip AND a.is_anomaly
    CROSS JOIN saved_scaler s
)
SELECT
    ip,
    CAST(row_number() OVER (PARTITION BY ip ORDER BY error DESC, feature_idx) AS INTEGER) AS rank,
    feature,
    value,
    expected,
    error / sum(error) OVER (PARTITION BY ip) AS share
FROM parts
