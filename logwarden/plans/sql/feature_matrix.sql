-- Model input per client: seven features, nulls as 0, rounded to 32-bit floats (DuckDB dialect).
-- Uses ip_features.
SELECT
    ip,
    [
        coalesce(CAST(total_requests AS FLOAT), 0),
        coalesce(CAST(error_rate AS FLOAT), 0),
        coalesce(CAST(unique_paths AS FLOAT), 0),
        coalesce(CAST(avg_size AS FLOAT), 0),
        coalesce(CAST(methods AS FLOAT), 0),
        coalesce(CAST(duration_sec AS FLOAT), 0),
        coalesce(CAST(requests_per_sec AS FLOAT), 0)
    ]::FLOAT[] AS features
FROM ip_features
