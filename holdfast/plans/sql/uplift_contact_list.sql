SELECT
    model_name,
    cust_key,
    row_number() OVER (PARTITION BY model_name ORDER BY uplift, cust_key) AS contact_rank,
    uplift,
    -100 * uplift - 5 AS expected_profit
FROM (SELECT DISTINCT * FROM uplift_evals WHERE isfinite(uplift))
QUALIFY contact_rank * 10 <= count(*) OVER (PARTITION BY model_name) * 3 AND uplift < -0.05
