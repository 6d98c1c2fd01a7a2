WITH ${judged_scores},
decisions AS (
    SELECT *, 'expected_value' AS policy, score > 0.05 AS contacted, 100 * score - 5 AS earning
    FROM judged_scores
    UNION ALL
    SELECT *, 'risk_threshold', score >= 0.35, 120 * score - 20 FROM judged_scores
    UNION ALL
    SELECT *, 'top_30_pct', in_top, 20 * score - 5 FROM judged_scores
)
SELECT
    model_name,
    policy,
    count(*) FILTER (contacted) AS n_contacted,
    n_contacted / count(*) AS contact_rate,
    count(*) FILTER (contacted AND y = 1) AS churners_reached,
    count(*) FILTER (NOT contacted AND y = 1) AS churners_missed,
    coalesce(sum(earning) FILTER (contacted), 0) AS expected_profit
FROM decisions
GROUP BY model_name, policy
