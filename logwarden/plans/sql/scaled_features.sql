-- Model features standardised with the stored scaler (DuckDB dialect). Uses feature_matrix.
SELECT
    fm.ip,
    list_transform(
        range(1, 8),
        lambda i: (CAST(fm.features[i] AS DOUBLE) - s.means[i]) / s.scales[i]
    ) AS scaled
FROM feature_matrix fm
CROSS JOIN (
    SELECT
        list(mean ORDER BY feature_idx) AS means,
        list(scale ORDER BY feature_idx) AS scales
    FROM saved_scaler
) s
