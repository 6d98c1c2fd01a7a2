WITH ${ranked_scores},
curve AS (
    SELECT
        *,
        sum(20 * score::DECIMAL(28, 20) - 5) OVER (PARTITION BY model_name ORDER BY k) AS profit
    FROM ranked_scores
    WHERE k * 10 <= n * 3
)
SELECT
    model_name,
    n AS n_rows,
    k AS k_at_max,
    k / n AS contact_rate_at_max,
    profit::DOUBLE AS max_profit,
    max_profit / (5 * k) AS roi_at_max
FROM curve
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY profit DESC, k) = 1
