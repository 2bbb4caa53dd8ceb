-- Means and Kolmogorov-Smirnov distance of each model feature between two logs (DuckDB dialect).
-- Uses feature_matrix, baseline_feature_matrix.
WITH names AS (
    SELECT * FROM (VALUES (0, 'total_requests'), (1, 'error_rate'), (2, 'unique_paths'), (3, 'avg_size'),
        (4, 'methods'), (5, 'duration_sec'), (6, 'requests_per_sec')) AS t(feature_idx, feature)
),
earlier AS (
    SELECT n.feature_idx, CAST(m.features[n.feature_idx + 1] AS DOUBLE) AS v FROM baseline_feature_matrix m CROSS JOIN names n
),
later AS (
    SELECT n.feature_idx, CAST(m.features[n.feature_idx + 1] AS DOUBLE) AS v FROM feature_matrix m CROSS JOIN names n
),
counts AS (
    SELECT feature_idx, v, sum(b) AS b, sum(c) AS c
    FROM (SELECT feature_idx, v, 1 AS b, 0 AS c FROM earlier UNION ALL SELECT feature_idx, v, 0, 1 FROM later) AS both_logs
    GROUP BY feature_idx, v
),
shares AS (
    SELECT
        feature_idx,
        sum(b) OVER (PARTITION BY feature_idx ORDER BY v) / (SELECT count(*) FROM baseline_feature_matrix) AS b,
        sum(c) OVER (PARTITION BY feature_idx ORDER BY v) / (SELECT count(*) FROM feature_matrix) AS c
    FROM counts
)
SELECT
    CAST(n.feature_idx AS INTEGER) AS feature_idx,
    n.feature,
    (SELECT avg(v) FROM earlier e WHERE e.feature_idx = n.feature_idx) AS baseline_mean,
    (SELECT avg(v) FROM later l WHERE l.feature_idx = n.feature_idx) AS current_mean,
    (SELECT max(abs(s.b - s.c)) FROM shares s WHERE s.feature_idx = n.feature_idx) AS distance
FROM names n
