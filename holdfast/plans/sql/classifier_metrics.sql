WITH ${judged_scores},
with_wins AS (
    SELECT
        *,
        greatest(least(score, 1 - pow(2, -52)), pow(2, -52)) AS clipped,
        (score >= 0.5)::INT AS at_half,
        in_top::INT AS at_top,
        sum(1 - y) OVER (PARTITION BY model_name ORDER BY score)
            - sum(1 - y) OVER (PARTITION BY model_name, score) / 2 AS wins
    FROM judged_scores
)
SELECT
    model_name,
    count(*) AS n_rows,
    sum(y * wins) / nullif(sum(y) * sum(1 - y), 0) AS auc,
    avg(-ln(if(y = 1, clipped, 1 - clipped))) AS logloss,
    coalesce(sum(y * at_half) / nullif(sum(at_half), 0), 0) AS precision_half,
    coalesce(sum(y * at_half) / nullif(sum(y), 0), 0) AS recall_half,
    coalesce(2 * sum(y * at_half) / nullif(sum(y + at_half), 0), 0) AS f1_half,
    coalesce(sum(y * at_top) / nullif(sum(at_top), 0), 0) AS precision_top30,
    coalesce(sum(y * at_top) / nullif(sum(y), 0), 0) AS recall_top30,
    coalesce(2 * sum(y * at_top) / nullif(sum(y + at_top), 0), 0) AS f1_top30
FROM with_wins
GROUP BY model_name
