WITH customers AS (SELECT DISTINCT * FROM subscribers)
SELECT
    column_name,
    if(regexp_replace(v, ${padding}, '', 'g') <> '', v, '') AS category,
    count(*) AS n_customers,
    sum(churn_flag)::BIGINT AS n_churned,
    avg(churn_flag) AS churn_rate
FROM (SELECT ${churn_flag} AS churn_flag, ${category_columns} FROM customers)
UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE churn_flag)))
GROUP BY ALL
