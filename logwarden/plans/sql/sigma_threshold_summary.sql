-- One-row account of the three-sigma cut over autoencoder errors (DuckDB dialect). Uses autoencoder_scores.
SELECT
    CAST(count(*) AS BIGINT) AS n_ips,
    CAST(3.0 AS DOUBLE) AS sensitivity,
    avg(anomaly_score) AS mean_error,
    stddev_pop(anomaly_score) AS std_error,
    avg(anomaly_score) + 3.0 * stddev_pop(anomaly_score) AS threshold,
    CAST(count(*) FILTER (WHERE is_anomaly) AS BIGINT) AS n_flagged
FROM autoencoder_scores
