-- The seven texts the grammar captures from each line, one row per line_id (DuckDB dialect).
WITH lines AS (
    SELECT line_id, any_value(raw) AS raw FROM access_lines GROUP BY line_id
),
captured AS (
    SELECT
        line_id,
        regexp_extract(
            raw,
            '(?s)([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+) .* \[([^\]]+)\] "([^ \t\n\x0B\f\r]+)[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)" ([0-9]+) ([0-9]+|-)',
            ['ip', 'timestamp_text', 'method', 'path', 'protocol', 'status_text', 'size_text']
        ) AS f
    FROM lines
)
SELECT
    line_id,
    nullif(f.ip, '') AS ip,
    nullif(f.timestamp_text, '') AS timestamp_text,
    nullif(f.method, '') AS method,
    nullif(f.path, '') AS path,
    nullif(f.protocol, '') AS protocol,
    nullif(f.status_text, '') AS status_text,
    nullif(f.size_text, '') AS size_text
FROM captured
