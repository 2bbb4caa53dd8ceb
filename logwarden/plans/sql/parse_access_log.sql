-- Typed requests, one row per line_id, from the access_lines table (DuckDB dialect).
-- The grammar is searched anywhere in raw; the leftmost match wins. Unmatched
-- lines keep their line_id with all seven fields null.
WITH lines AS (
    SELECT line_id, any_value(raw) AS raw
    FROM access_lines
    GROUP BY line_id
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
),
fields AS (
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
),
time_parts AS (
    SELECT
        *,
        regexp_extract(
            timestamp_text,
            '^([0-9]{1,2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-])([0-9]{2}):?([0-9]{2})$',
            ['d', 'mon', 'y', 'hh', 'mi', 'ss', 'sign', 'oh', 'om']
        ) AS t
    FROM fields
),
time_values AS (
    SELECT
        *,
        CASE WHEN t.d <> '' THEN TRY_CAST(t.d AS INTEGER) END AS d,
        list_position(
            ['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'],
            lower(t.mon)
        ) AS mo,
        CASE WHEN t.d <> '' THEN TRY_CAST(t.y AS INTEGER) END AS y,
        CASE WHEN t.d <> '' THEN TRY_CAST(t.hh AS INTEGER) END AS hh,
        CASE WHEN t.d <> '' THEN TRY_CAST(t.mi AS INTEGER) END AS mi,
        CASE WHEN t.d <> '' THEN TRY_CAST(t.ss AS INTEGER) END AS ss,
        CASE WHEN t.d <> '' THEN
            (CASE WHEN t.sign = '-' THEN -1 ELSE 1 END)
            * (TRY_CAST(t.oh AS INTEGER) * 60 + TRY_CAST(t.om AS INTEGER))
        END AS offset_minutes,
        CASE WHEN t.d <> '' THEN TRY_CAST(t.om AS INTEGER) END AS om
    FROM time_parts
)
SELECT
    line_id,
    ip,
    CASE
        WHEN mo IS NOT NULL AND d BETWEEN 1 AND 31 AND hh < 24 AND mi < 60 AND ss < 60
            AND om < 60 AND abs(offset_minutes) <= 18 * 60
            AND d <= day(last_day(make_date(y, mo, 1)))
        THEN make_timestamp(y, mo, d, hh, mi, ss) - to_minutes(offset_minutes)
    END AS "timestamp",
    method,
    path,
    protocol,
    TRY_CAST(status_text AS INTEGER) AS status,
    CASE WHEN size_text = '-' THEN 0 ELSE TRY_CAST(size_text AS BIGINT) END AS size
FROM time_values
