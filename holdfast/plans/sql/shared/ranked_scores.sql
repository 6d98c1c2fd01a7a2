ranked_scores AS (
    SELECT
        *,
        row_number() OVER by_risk AS k,
        count(*) OVER (PARTITION BY model_name) AS n,
        sum(score) OVER by_risk AS risk
    FROM (SELECT DISTINCT * FROM risk_scores WHERE ${usable_score})
    WINDOW by_risk AS (PARTITION BY model_name ORDER BY score DESC, cust_key)
)
