-- Pages requested by flagged clients, beside other clients' requests (DuckDB dialect). Uses labelled_requests.
SELECT
    split_part(path, '?', 1) AS page,
    CAST(count(DISTINCT ip) FILTER (WHERE is_anomaly) AS BIGINT) AS flagged_clients,
    CAST(count(*) FILTER (WHERE is_anomaly) AS BIGINT) AS flagged_requests,
    CAST(count(*) FILTER (WHERE is_anomaly AND status >= 400) AS BIGINT) AS flagged_errors,
    CAST(count(*) FILTER (WHERE NOT is_anomaly) AS BIGINT) AS other_requests
FROM labelled_requests
GROUP BY 1
HAVING count(*) FILTER (WHERE is_anomaly) > 0
