WITH RECURSIVE ${record_inputs},
used_trees AS (FROM model_trees WHERE model_name IN ('baseline', 'churn')),
${tree_walk},
profits AS (
    SELECT
        model_name,
        count(*) OVER (PARTITION BY model_name) AS n_rows,
        row_number() OVER by_risk AS k,
        sum(20 * probability - 5) OVER by_risk AS profit
    FROM probabilities
    WINDOW by_risk AS (PARTITION BY model_name ORDER BY probability DESC, id)
)
SELECT
    'profit' AS report,
    model_name,
    n_rows,
    max(profit) AS max_profit,
    first(k ORDER BY profit DESC, k) / n_rows AS contact_rate_at_max,
    NULL AS auc_qini
FROM profits
WHERE k * 10 <= n_rows * 3
GROUP BY model_name, n_rows
UNION ALL
SELECT 'uplift', model_name, n_rows, NULL, NULL, auc_qini FROM (${uplift_summary})
