WITH ${cleaning},
exports AS (SELECT DISTINCT *, NULL AS treatment, NULL AS churn_score FROM subscriber_snapshots),
export_numbers AS (
    SELECT cust_key, exported_at, column_name, if(isfinite(x), x, median_value) AS x
    FROM (
        FROM (SELECT cust_key, exported_at, ${numeric_columns} FROM exports)
        UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (cust_key, exported_at))))
    )
    LEFT JOIN medians USING (column_name)
),
export_text AS (
    SELECT
        *,
        if(regexp_replace(v, ${padding}, '', 'g') <> '', v, mode_value) AS category
    FROM (
        FROM (SELECT cust_key, exported_at, ${category_columns} FROM exports)
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (cust_key, exported_at))))
    )
    LEFT JOIN modes USING (column_name)
),
encoded AS (
    SELECT
        cust_key,
        exported_at,
        coalesce(list(indicator_name ORDER BY indicator_name) FILTER (category_code > 0), [])
            AS indicators,
        (count(category) - count(category_code))::INT AS n_unseen
    FROM export_text LEFT JOIN vocabulary USING (column_name, category)
    GROUP BY cust_key, exported_at
)
SELECT *
FROM (
    FROM export_numbers
    PIVOT (max(x) FOR column_name IN ('tenure', 'monthlycharges', 'totalcharges', 'seniorcitizen'))
)
JOIN encoded USING (cust_key, exported_at)
