SELECT churn AS churn_value, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS proportion
FROM subscribers
WHERE churn IS NOT NULL
GROUP BY churn
