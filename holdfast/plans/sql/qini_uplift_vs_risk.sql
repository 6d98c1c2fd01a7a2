WITH ${judged_estimates},
shared AS (
    SELECT
        u.model_name AS uplift_model,
        r.model_name AS risk_model,
        cust_key,
        uplift,
        score,
        2 * treatment * u.y - treatment - u.y AS step
    FROM judged_estimates u
    JOIN (SELECT DISTINCT * FROM risk_scores WHERE ${usable_score}) r USING (cust_key)
),
trapezoids AS (
    SELECT
        uplift_model,
        risk_model,
        if(row_number() OVER by_uplift > 1, sum(step) OVER by_uplift - step / 2, 0) AS by_uplift,
        if(row_number() OVER by_risk > 1, sum(step) OVER by_risk - step / 2, 0) AS by_risk
    FROM shared
    WINDOW
        by_uplift AS (PARTITION BY uplift_model, risk_model ORDER BY uplift DESC, cust_key),
        by_risk AS (PARTITION BY uplift_model, risk_model ORDER BY score DESC, cust_key)
)
SELECT
    uplift_model,
    risk_model,
    count(*) AS n_rows,
    avg(by_uplift) AS area_by_uplift,
    avg(by_risk) AS area_by_risk
FROM trapezoids
GROUP BY ALL
