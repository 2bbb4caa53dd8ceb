-- Mean and population deviation (1 where it is 0) of each model feature (DuckDB dialect).
-- Uses feature_matrix.
WITH positions AS (
    SELECT unnest(range(1, 8)) AS i
),
names AS (
    SELECT i, ['total_requests', 'error_rate', 'unique_paths', 'avg_size', 'methods',
               'duration_sec', 'requests_per_sec'][i] AS feature
    FROM positions
)
SELECT
    CAST(n.i - 1 AS INTEGER) AS feature_idx,
    n.feature,
    avg(CAST(fm.features[n.i] AS DOUBLE)) AS mean,
    CASE WHEN stddev_pop(CAST(fm.features[n.i] AS DOUBLE)) = 0 THEN 1.0
         ELSE stddev_pop(CAST(fm.features[n.i] AS DOUBLE)) END AS scale
FROM names n
CROSS JOIN feature_matrix fm
GROUP BY n.i, n.feature
