churn_features AS (
    SELECT DISTINCT node.feature
    FROM (SELECT unnest(nodes) AS node FROM model_trees WHERE model_name = 'churn')
    WHERE node.feature IS NOT NULL
)
