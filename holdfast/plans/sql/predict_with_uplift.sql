WITH RECURSIVE ${record_inputs},
used_trees AS (FROM model_trees WHERE model_name IN ('churn', 'treated', 'control')),
${tree_walk}
SELECT
    id AS record_id,
    max(probability) FILTER (model_name = 'churn') AS churn_prob,
    max(probability) FILTER (model_name = 'treated')
        - max(probability) FILTER (model_name = 'control') AS uplift
FROM probabilities
GROUP BY id
