WITH ${judged_scores},
points AS (
    SELECT
        model_name,
        score AS threshold,
        [sum(y), sum(1 - y)] AS rise,
        sum(sum(y)) OVER downwards AS tp,
        sum(sum(1 - y)) OVER downwards AS fp
    FROM judged_scores
    GROUP BY model_name, score
    WINDOW downwards AS (PARTITION BY model_name ORDER BY score DESC)
    QUALIFY row_number() OVER downwards = 1 OR rise IS DISTINCT FROM lead(rise) OVER downwards
    UNION ALL
    SELECT DISTINCT model_name, NULL, NULL, 0, 0 FROM judged_scores
)
SELECT
    model_name,
    row_number() OVER (PARTITION BY model_name ORDER BY tp + fp) - 1 AS point_no,
    threshold,
    tp::BIGINT AS true_positives,
    fp::BIGINT AS false_positives,
    tp / nullif(max(tp) OVER (PARTITION BY model_name), 0) AS tpr,
    fp / nullif(max(fp) OVER (PARTITION BY model_name), 0) AS fpr
FROM points
