WITH ${requests},
${churn_features},
slots AS (
    SELECT request_id, customer_id, unnest((SELECT list(feature) FROM churn_features)) AS feature
    FROM verdicts
    WHERE accepted
)
SELECT request_id, customer_id, list(coalesce(x, 0) ORDER BY feature) AS features
FROM slots LEFT JOIN produced USING (request_id, feature)
GROUP BY ALL
