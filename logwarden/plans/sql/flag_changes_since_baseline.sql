-- Stored-forest verdicts on two successive logs per client (DuckDB dialect).
-- Uses forest_scores, baseline_forest_scores.
SELECT
    coalesce(p.ip, c.ip) AS ip,
    p.anomaly_score AS previous_score,
    p.is_anomaly AS previous_flag,
    c.anomaly_score AS current_score,
    c.is_anomaly AS current_flag,
    CASE
        WHEN p.is_anomaly AND c.is_anomaly THEN 'continuing'
        WHEN c.is_anomaly THEN 'new'
        WHEN p.is_anomaly THEN 'ended'
        ELSE 'none'
    END AS change
FROM baseline_forest_scores p
FULL JOIN forest_scores c ON c.ip = p.ip
