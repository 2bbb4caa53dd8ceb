-- Stored isolation forest applied to every client (DuckDB dialect). Uses ip_features, feature_matrix.
-- A row walks each tree from node 1 to 2i (value at or below the split) or 2i + 1 until a
-- leaf; h = leaf depth + c(leaf n_samples); score = -2^(-mean h / c(sample_size)).
WITH RECURSIVE walk(ip, tree_id, node_id) AS (
    SELECT fm.ip, t.tree_id, 1
    FROM feature_matrix fm
    CROSS JOIN (SELECT DISTINCT tree_id FROM saved_forest_nodes) t
    UNION ALL
    SELECT
        w.ip,
        w.tree_id,
        CASE WHEN CAST(fm.features[n.feature_idx + 1] AS DOUBLE) <= n.split_value
             THEN 2 * w.node_id ELSE 2 * w.node_id + 1 END
    FROM walk w
    JOIN saved_forest_nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
    JOIN feature_matrix fm ON fm.ip = w.ip
    WHERE n.feature_idx IS NOT NULL
),
path_lengths AS (
    SELECT
        w.ip,
        avg(
            n.depth + CASE
                WHEN n.n_samples <= 1 THEN 0.0
                WHEN n.n_samples = 2 THEN 1.0
                ELSE 2.0 * (ln(n.n_samples - 1.0) + 0.5772156649) - 2.0 * (n.n_samples - 1.0) / n.n_samples
            END
        ) AS mean_h
    FROM walk w
    JOIN saved_forest_nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
    WHERE n.feature_idx IS NULL
    GROUP BY w.ip
),
meta AS (
    SELECT
        score_offset,
        CASE
            WHEN sample_size <= 1 THEN 0.0
            WHEN sample_size = 2 THEN 1.0
            ELSE 2.0 * (ln(sample_size - 1.0) + 0.5772156649) - 2.0 * (sample_size - 1.0) / sample_size
        END AS norm
    FROM saved_forest_meta
)
SELECT
    p.*,
    -pow(2.0, -pl.mean_h / meta.norm) AS anomaly_score,
    -pow(2.0, -pl.mean_h / meta.norm) < meta.score_offset AS is_anomaly
FROM ip_features p
JOIN path_lengths pl USING (ip)
CROSS JOIN meta
