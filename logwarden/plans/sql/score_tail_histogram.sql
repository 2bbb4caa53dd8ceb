-- Autoencoder errors above their mean in 50 equal-width bins (DuckDB dialect). Uses autoencoder_scores.
WITH stats AS (
    SELECT avg(anomaly_score) AS mean_error, avg(anomaly_score) + 3.0 * stddev_pop(anomaly_score) AS threshold
    FROM autoencoder_scores
),
tail AS (
    SELECT s.anomaly_score FROM autoencoder_scores s CROSS JOIN stats WHERE s.anomaly_score > stats.mean_error
),
bounds AS (
    SELECT
        CASE WHEN max(anomaly_score) = min(anomaly_score) THEN min(anomaly_score) - 0.5 ELSE min(anomaly_score) END AS lo,
        CASE WHEN max(anomaly_score) = min(anomaly_score) THEN max(anomaly_score) + 0.5 ELSE max(anomaly_score) END AS hi,
        count(*) AS n_tail
    FROM tail
),
binned AS (
    SELECT CAST(least(floor((t.anomaly_score - b.lo) / ((b.hi - b.lo) / 50)) + 1, 50) AS INTEGER) AS bin
    FROM tail t CROSS JOIN bounds b
)
SELECT
    CAST(g.bin AS INTEGER) AS bin,
    b.lo + (g.bin - 1) * ((b.hi - b.lo) / 50) AS lower,
    b.lo + g.bin * ((b.hi - b.lo) / 50) AS upper,
    CAST(count(binned.bin) AS BIGINT) AS n,
    stats.threshold
FROM (SELECT unnest(range(1, 51)) AS bin) g
CROSS JOIN bounds b
CROSS JOIN stats
LEFT JOIN binned ON binned.bin = g.bin
WHERE b.n_tail > 0
GROUP BY g.bin, b.lo, b.hi, stats.threshold
