WITH ${judged_scores},
segmented AS (
    SELECT model_name, coalesce(code, -1) AS contract_type_code, score, y
    FROM judged_scores
    LEFT JOIN (SELECT DISTINCT cust_key, ${contract_type_code} AS code FROM subscribers)
        USING (cust_key)
),
with_wins AS (
    SELECT
        *,
        sum(1 - y) OVER (PARTITION BY model_name, contract_type_code ORDER BY score)
            - sum(1 - y) OVER (PARTITION BY model_name, contract_type_code, score) / 2 AS wins
    FROM segmented
)
SELECT
    model_name,
    contract_type_code,
    count(*) AS n_rows,
    avg(score) AS mean_score,
    avg(y) AS churn_rate,
    sum(y * wins) / nullif(sum(y) * sum(1 - y), 0) AS auc
FROM with_wins
GROUP BY ALL
