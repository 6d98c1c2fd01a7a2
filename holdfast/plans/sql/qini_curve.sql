WITH ${judged_estimates}
SELECT
    model_name,
    row_number() OVER by_uplift AS k,
    k / count(*) OVER (PARTITION BY model_name) AS rate,
    (sum(2 * treatment * y - treatment - y) OVER by_uplift)::BIGINT AS qini
FROM judged_estimates
WINDOW by_uplift AS (PARTITION BY model_name ORDER BY uplift DESC, cust_key)
