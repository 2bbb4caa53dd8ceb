-- Lines, rejections by reason and the rejected share per server (DuckDB dialect).
-- Uses parse_access_log.
WITH lines AS (
    SELECT line_id, any_value(host) AS host FROM access_lines GROUP BY line_id
)
SELECT
    l.host,
    CAST(count(*) AS BIGINT) AS n_lines,
    CAST(count(*) FILTER (WHERE p.ip IS NULL) AS BIGINT) AS n_no_match,
    CAST(count(*) FILTER (WHERE p.ip IS NOT NULL AND p."timestamp" IS NULL) AS BIGINT) AS n_bad_timestamp,
    count(*) FILTER (WHERE p."timestamp" IS NULL) / count(*) AS rejected_share
FROM lines l
JOIN parse_access_log p USING (line_id)
GROUP BY l.host
