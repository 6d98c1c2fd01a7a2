WITH ${judged_estimates},
placed AS (
    SELECT *, place <= n * decile // 10 AS reached
    FROM (
        SELECT
            *,
            row_number() OVER (PARTITION BY model_name ORDER BY uplift, cust_key) AS place,
            count(*) OVER (PARTITION BY model_name) AS n,
            unnest(range(1, 11))::INT AS decile
        FROM judged_estimates
    )
)
SELECT
    model_name,
    decile,
    count(*) FILTER (reached) AS k,
    count(*) FILTER (reached AND treatment = 1) AS n_treated,
    count(*) FILTER (reached AND treatment = 0) AS n_control,
    count(*) FILTER (reached AND treatment = 1 AND y = 1) AS churned_treated,
    count(*) FILTER (reached AND treatment = 0 AND y = 1) AS churned_control,
    churned_control * n_treated / nullif(n_control, 0) - churned_treated AS customers_saved
FROM placed
GROUP BY model_name, decile
