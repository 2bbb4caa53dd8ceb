-- Visits of every client, split after more than 1,800 idle seconds (DuckDB dialect). Uses valid_requests.
WITH ordered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY ip ORDER BY timestamp, line_id) AS place,
        lag(timestamp) OVER (PARTITION BY ip ORDER BY timestamp, line_id) AS before
    FROM valid_requests
),
numbered AS (
    SELECT
        *,
        sum(CASE WHEN before IS NULL OR epoch_us(timestamp) - epoch_us(before) > 1800000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY ip ORDER BY place) AS visit
    FROM ordered
),
ends AS (
    SELECT ip, visit, min(place) AS first, max(place) AS last FROM numbered GROUP BY ip, visit
)
SELECT
    n.ip,
    min(n.timestamp) AS session_start,
    max(n.timestamp) AS session_end,
    CAST(count(*) AS BIGINT) AS requests,
    CAST(count(*) FILTER (WHERE n.status >= 400) AS BIGINT) AS errors,
    CAST(coalesce(sum(n.size), 0) AS DECIMAL(38, 0)) AS bytes,
    max(CASE WHEN n.place = e.first THEN n.path END) AS entry_path,
    max(CASE WHEN n.place = e.last THEN n.path END) AS exit_path
FROM numbered n
JOIN ends e ON e.ip = n.ip AND e.visit = n.visit
GROUP BY n.ip, n.visit
