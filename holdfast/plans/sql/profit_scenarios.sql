WITH ${ranked_scores},
by_margin AS (SELECT *, unnest([50, 100, 200]) AS margin FROM ranked_scores),
by_cost AS (SELECT *, unnest([5, 20]) AS contact_cost FROM by_margin),
by_effect AS (SELECT *, unnest([10, 20, 40]) AS effect_pct FROM by_cost),
by_budget AS (SELECT *, unnest([10, 30]) AS budget_pct FROM by_effect),
curves AS (
    SELECT
        *,
        sum(margin * effect_pct // 100 * score::DECIMAL(24, 20) - contact_cost) OVER (
            PARTITION BY model_name, margin, contact_cost, effect_pct, budget_pct ORDER BY k
        ) AS profit
    FROM by_budget
    WHERE k * 100 <= n * budget_pct
)
SELECT
    model_name,
    margin,
    contact_cost,
    effect_pct,
    budget_pct,
    first(k ORDER BY profit DESC, k) AS k_at_max,
    k_at_max / max(n) AS contact_rate_at_max,
    max(profit)::DOUBLE AS max_profit
FROM curves
GROUP BY model_name, margin, contact_cost, effect_pct, budget_pct
