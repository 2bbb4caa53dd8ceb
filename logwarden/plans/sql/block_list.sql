-- Widest ranges (/24 to /32) around flagged addresses that hold no other client (DuckDB dialect). Uses forest_scores.
WITH addresses AS (
    SELECT
        CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
            + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT) AS address,
        total_requests,
        is_anomaly
    FROM forest_scores
    WHERE regexp_full_match(ip, '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.|$)){4}') AND ip NOT LIKE '%.'
),
widest AS (
    SELECT f.address, any_value(f.total_requests) AS total_requests, min(p.prefix) AS prefix
    FROM addresses f, (SELECT unnest(range(24, 33)) AS prefix) p
    WHERE f.is_anomaly AND NOT EXISTS (
        SELECT 1 FROM addresses o
        WHERE NOT o.is_anomaly AND o.address >> (32 - p.prefix) = f.address >> (32 - p.prefix)
    )
    GROUP BY f.address
),
ranges AS (
    SELECT (address >> (32 - prefix)) << (32 - prefix) AS first, prefix, total_requests FROM widest
)
SELECT
    concat(first >> 24, '.', (first >> 16) & 255, '.', (first >> 8) & 255, '.', first & 255, '/', prefix) AS network,
    CAST(count(*) AS BIGINT) AS clients,
    CAST(sum(total_requests) AS BIGINT) AS requests
FROM ranges
GROUP BY 1
