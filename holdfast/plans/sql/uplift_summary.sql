SELECT model_name, count(*) AS n_rows, coalesce(sum(area), 0) AS auc_qini
FROM (
    SELECT model_name, (qini + lag(qini) OVER along) / 2 * (rate - lag(rate) OVER along) AS area
    FROM (${qini_curve})
    WINDOW along AS (PARTITION BY model_name ORDER BY k)
)
GROUP BY model_name
