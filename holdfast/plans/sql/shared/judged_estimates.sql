judged_estimates AS (
    SELECT DISTINCT *
    FROM uplift_evals
    WHERE isfinite(uplift) AND treatment IN (0, 1) AND y IN (0, 1)
)
