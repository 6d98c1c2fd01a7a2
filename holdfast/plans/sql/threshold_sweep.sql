WITH ${judged_scores},
counts AS (
    SELECT
        model_name,
        threshold_pct::INT AS threshold_pct,
        count(*) FILTER (score >= threshold_pct / 100 AND y = 1) AS true_positives,
        count(*) FILTER (score >= threshold_pct / 100 AND y = 0) AS false_positives,
        count(*) FILTER (score < threshold_pct / 100 AND y = 1) AS false_negatives,
        count(*) FILTER (score < threshold_pct / 100 AND y = 0) AS true_negatives
    FROM (SELECT *, unnest(range(101)) AS threshold_pct FROM judged_scores)
    GROUP BY ALL
)
SELECT
    *,
    coalesce(true_positives / nullif(true_positives + false_positives, 0), 0) AS precision_value,
    coalesce(true_positives / nullif(true_positives + false_negatives, 0), 0) AS recall_value,
    coalesce(2 * precision_value * recall_value / nullif(precision_value + recall_value, 0), 0)
        AS f1_value
FROM counts
