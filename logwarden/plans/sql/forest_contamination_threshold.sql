-- Contamination quantile of the stored forest's scores on this log, linearly interpolated
-- between the order statistics at floor(p) and ceil(p), p = contamination x (N - 1)
-- (DuckDB dialect). Uses forest_scores.
WITH ranked AS (
    SELECT anomaly_score, row_number() OVER (ORDER BY anomaly_score) - 1 AS r, count(*) OVER () AS n
    FROM forest_scores
),
pos AS (
    SELECT m.contamination, r.n, m.contamination * (r.n - 1) AS p
    FROM (SELECT any_value(n) AS n FROM ranked) r
    CROSS JOIN saved_forest_meta m
),
cut AS (
    SELECT
        pos.contamination,
        pos.n,
        lo.anomaly_score + (pos.p - floor(pos.p)) * (hi.anomaly_score - lo.anomaly_score) AS threshold
    FROM pos
    JOIN ranked lo ON lo.r = floor(pos.p)
    JOIN ranked hi ON hi.r = ceil(pos.p)
)
SELECT
    cut.contamination,
    CAST(cut.n AS BIGINT) AS n_ips,
    cut.threshold,
    (SELECT CAST(count(*) AS BIGINT) FROM forest_scores WHERE anomaly_score < cut.threshold) AS n_flagged
FROM cut
