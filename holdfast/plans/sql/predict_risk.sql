WITH RECURSIVE ${requests},
inputs AS MATERIALIZED (SELECT request_id AS id, feature, x FROM produced),
used_trees AS (FROM model_trees WHERE model_name = 'churn'),
${tree_walk}
SELECT request_id, customer_id, probability AS churn_probability, 'xgb_telco_v1' AS model_version
FROM verdicts JOIN probabilities ON id = request_id
