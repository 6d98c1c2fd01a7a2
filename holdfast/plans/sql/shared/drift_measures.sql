-- Compares each period of current_cells (period, feature, v) with all of subscribers.
reference_cells AS (
    FROM (SELECT ${drift_columns} FROM subscribers) UNPIVOT (v FOR feature IN (COLUMNS(*)))
),
comparisons AS (
    SELECT
        period,
        feature,
        if(feature IN ('tenure', 'monthlycharges', 'totalcharges'), 'numeric', 'categorical')
            AS kind,
        count(*) AS current_rows
    FROM current_cells
    GROUP BY period, feature
),
observations AS (
    SELECT *, if(kind = 'numeric', try_cast(v AS DOUBLE), 0) AS x
    FROM (
        SELECT period, feature, kind, v, 0 AS is_current
        FROM reference_cells JOIN comparisons USING (feature)
        UNION ALL
        SELECT period, feature, kind, v, 1
        FROM current_cells JOIN comparisons USING (period, feature)
    )
    WHERE isfinite(x) AND regexp_replace(v, ${padding}, '', 'g') <> ''
),
shares AS (
    SELECT
        period,
        feature,
        x,
        sum(1 - is_current) AS a,
        sum(is_current) AS b,
        a / nullif(sum(a) OVER (PARTITION BY period, feature), 0) AS p,
        b / nullif(sum(b) OVER (PARTITION BY period, feature), 0) AS q
    FROM observations
    GROUP BY period, feature, v, x
),
sums AS (
    SELECT
        period,
        feature,
        sum(a)::BIGINT AS a,
        sum(b)::BIGINT AS b,
        count(*) FILTER (a = 0) AS new_values,
        max(gap) AS ks_statistic,
        sum(gap * width) AS wasserstein,
        sqrt(abs(sum(
            if(p = 0, 0, p * ln(2 * p / (p + q))) + if(q = 0, 0, q * ln(2 * q / (p + q)))
        )) / 2) AS js_distance,
        sum(
            (if(q = 0, 0.0001, q) - if(p = 0, 0.0001, p))
            * ln(if(q = 0, 0.0001, q) / if(p = 0, 0.0001, p))
        ) AS psi
    FROM (
        SELECT
            *,
            abs(sum(p - q) OVER upwards) AS gap,
            coalesce(lead(x) OVER upwards - x, 0) AS width
        FROM shares
        WINDOW upwards AS (PARTITION BY period, feature ORDER BY x)
    )
    GROUP BY period, feature
),
deviations AS (
    SELECT period, feature, stddev_pop(x) AS deviation
    FROM observations
    WHERE is_current = 0
    GROUP BY ALL
),
measures AS (
    SELECT
        *,
        coalesce(a, 0) AS n_reference,
        coalesce(b, 0) AS n_current,
        coalesce(new_values, 0) AS n_new_values,
        wasserstein / greatest(deviation, 0.001) AS normed_distance,
        if(kind = 'numeric', normed_distance, js_distance) AS distance,
        coalesce(distance >= 0.1, false) AS drifted
    FROM comparisons
    LEFT JOIN sums USING (period, feature)
    LEFT JOIN deviations USING (period, feature)
)
