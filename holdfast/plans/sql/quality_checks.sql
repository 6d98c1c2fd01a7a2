WITH outcomes AS (
    SELECT 'not_null_customer_id' AS test_name, count(*) AS failures, count(*) AS failing_rows
    FROM subscribers
    WHERE customerid IS NULL
    UNION ALL
    SELECT 'not_null_churn', count(*), count(*)
    FROM subscribers
    WHERE churn IS NULL OR churn NOT IN ('Yes', 'No')
    UNION ALL
    SELECT 'unique_customer_id', count(*), coalesce(sum(n), 0)::BIGINT
    FROM (SELECT count(customerid) AS n FROM subscribers GROUP BY customerid)
    WHERE n > 1
)
SELECT unnest(['staging', 'mart']) AS layer, *, failures = 0 AS passed FROM outcomes
