-- Page and hour pairs with far more clients than the page usually has (DuckDB dialect). Uses valid_requests.
WITH page_hours AS (
    SELECT
        split_part(path, '?', 1) AS page,
        CAST(floor(epoch_us("timestamp") / 3600000000.0) AS BIGINT) AS hour,
        count(DISTINCT ip) AS clients,
        count(*) AS requests
    FROM valid_requests
    GROUP BY 1, 2
),
hours AS (SELECT max(hour) - min(hour) + 1 AS n FROM page_hours),
usual AS (
    SELECT page, n, CAST(sum(clients) AS HUGEINT) AS total, CAST(sum(clients * clients) AS HUGEINT) AS squares
    FROM page_hours, hours
    GROUP BY page, n
)
SELECT
    page,
    make_timestamp(hour * 3600000000) AS hour_start,
    CAST(clients AS BIGINT) AS clients,
    CAST(requests AS BIGINT) AS requests,
    total / n AS mean_clients,
    total / n + 3 * sqrt(n * squares - total * total) / n AS threshold
FROM page_hours
JOIN usual USING (page)
WHERE clients >= 5
  AND n * clients > total
  AND (n * clients - total) * (n * clients - total) > 9 * (n * squares - total * total)
