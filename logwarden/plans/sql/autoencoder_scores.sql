-- Mean squared reconstruction error per client and the three-sigma flag (DuckDB dialect).
-- Uses ip_features, autoencoder_reconstruction.
WITH errors AS (
    SELECT
        ip,
        list_sum(list_transform(range(1, len(scaled) + 1), lambda i: (scaled[i] - reconstruction[i]) ^ 2))
            / len(scaled) AS anomaly_score
    FROM autoencoder_reconstruction
),
cut AS (
    SELECT
        avg(anomaly_score) + 3.0 * stddev_pop(anomaly_score) AS threshold,
        max(anomaly_score) > min(anomaly_score) AS varied
    FROM errors
)
SELECT
    p.*,
    e.anomaly_score,
    coalesce(cut.varied AND e.anomaly_score > cut.threshold, false) AS is_anomaly
FROM ip_features p
JOIN errors e USING (ip)
CROSS JOIN cut
