WITH ${ranked_scores},
budgets AS (
    SELECT model_name, budget_pct::INT AS budget_pct, n * budget_pct // 100 AS k
    FROM (SELECT DISTINCT model_name, n, unnest(range(0, 101, 5)) AS budget_pct FROM ranked_scores)
)
SELECT
    model_name,
    budget_pct,
    k,
    coalesce(20 * risk, 0) AS gain,
    (5 * k)::DOUBLE AS contact_cost,
    if(k = 0, 0, (gain - contact_cost) / contact_cost) AS roi
FROM budgets LEFT JOIN ranked_scores USING (model_name, k)
