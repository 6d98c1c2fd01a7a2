judged_scores AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY model_name ORDER BY score DESC, cust_key) * 10
            <= count(*) OVER (PARTITION BY model_name) * 3 AS in_top
    FROM (SELECT DISTINCT * FROM risk_scores WHERE ${usable_score} AND y IN (0, 1))
)
