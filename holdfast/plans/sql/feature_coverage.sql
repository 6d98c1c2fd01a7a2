WITH ${requests},
${churn_features}
SELECT feature, churn_features.feature IS NOT NULL AS in_model, count(request_id) AS n_requests
FROM produced FULL JOIN churn_features USING (feature)
GROUP BY ALL
