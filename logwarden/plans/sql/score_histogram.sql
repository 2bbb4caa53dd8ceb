-- Autoencoder errors in 100 equal-width bins with the sigma threshold (DuckDB dialect).
-- Uses autoencoder_scores.
WITH bounds AS (
    SELECT
        CASE WHEN max(anomaly_score) = min(anomaly_score) THEN min(anomaly_score) - 0.5 ELSE min(anomaly_score) END AS lo,
        CASE WHEN max(anomaly_score) = min(anomaly_score) THEN max(anomaly_score) + 0.5 ELSE max(anomaly_score) END AS hi,
        avg(anomaly_score) + 3.0 * stddev_pop(anomaly_score) AS threshold
    FROM autoencoder_scores
),
binned AS (
    SELECT CAST(least(floor((s.anomaly_score - b.lo) / ((b.hi - b.lo) / 100)) + 1, 100) AS INTEGER) AS bin
    FROM autoencoder_scores s CROSS JOIN bounds b
)
SELECT
    CAST(g.bin AS INTEGER) AS bin,
    b.lo + (g.bin - 1) * ((b.hi - b.lo) / 100) AS lower,
    b.lo + g.bin * ((b.hi - b.lo) / 100) AS upper,
    CAST(count(binned.bin) AS BIGINT) AS n,
    b.threshold
FROM (SELECT unnest(range(1, 101)) AS bin) g
CROSS JOIN bounds b
LEFT JOIN binned ON binned.bin = g.bin
GROUP BY g.bin, b.lo, b.hi, b.threshold
