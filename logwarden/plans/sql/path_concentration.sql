-- Each client's most requested path (smallest on ties) and its share (DuckDB dialect).
-- Uses valid_requests.
WITH per_path AS (
    SELECT ip, path, count(*) AS n FROM valid_requests GROUP BY ip, path
),
ranked AS (
    SELECT
        ip,
        path,
        n,
        sum(n) OVER (PARTITION BY ip) AS total,
        row_number() OVER (PARTITION BY ip ORDER BY n DESC, path) AS r
    FROM per_path
)
SELECT
    ip,
    CAST(total AS BIGINT) AS total_requests,
    path AS top_path,
    CAST(n AS BIGINT) AS top_path_requests,
    n / total AS top_path_share
FROM ranked
WHERE r = 1
