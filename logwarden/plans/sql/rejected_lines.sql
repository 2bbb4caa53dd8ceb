-- Lines without a usable request and the reason (DuckDB dialect). Uses parse_access_log.
WITH lines AS (
    SELECT line_id, any_value(host) AS host, any_value(raw) AS raw FROM access_lines GROUP BY line_id
)
SELECT
    l.line_id,
    l.host,
    l.raw,
    CASE WHEN p.ip IS NULL THEN 'no_match' ELSE 'bad_timestamp' END AS reason
FROM lines l
JOIN parse_access_log p USING (line_id)
WHERE p."timestamp" IS NULL
