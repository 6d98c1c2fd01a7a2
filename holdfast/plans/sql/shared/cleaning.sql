customers AS (SELECT DISTINCT * FROM subscribers),
number_cells AS (
    SELECT cust_key, column_name, if(isfinite(x), x, NULL) AS x
    FROM (SELECT cust_key, ${numeric_columns} FROM customers)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE cust_key)))
),
text_cells AS (
    SELECT cust_key, column_name, if(regexp_replace(v, ${padding}, '', 'g') = '', NULL, v) AS v
    FROM (SELECT cust_key, churn, ${category_columns} FROM customers)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE cust_key)))
),
medians AS (SELECT column_name, median(x) AS median_value FROM number_cells GROUP BY ALL),
modes AS (
    SELECT column_name, first(v ORDER BY n DESC, v) AS mode_value
    FROM (SELECT column_name, v, count(*) AS n FROM text_cells WHERE v IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
),
filled_numbers AS (
    SELECT cust_key, column_name, coalesce(x, median_value) AS x
    FROM number_cells JOIN medians USING (column_name)
),
filled_text AS (
    SELECT cust_key, column_name, coalesce(v, mode_value) AS category
    FROM text_cells LEFT JOIN modes USING (column_name)
),
vocabulary AS (
    SELECT
        column_name,
        category,
        (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS category_code,
        if(category_code > 0, column_name || '_' || category, NULL) AS indicator_name,
        count(*) AS n_customers
    FROM filled_text
    WHERE column_name <> 'churn' AND category IS NOT NULL
    GROUP BY column_name, category
),
clean_numbers AS (
    SELECT *
    FROM filled_numbers
    PIVOT (max(x) FOR column_name IN (
        'tenure', 'monthlycharges', 'totalcharges', 'seniorcitizen', 'treatment', 'churn_score'
    ))
),
clean_text AS (
    SELECT
        cust_key,
        max(category) FILTER (column_name = 'churn') AS churn,
        coalesce(list(indicator_name ORDER BY indicator_name) FILTER (category_code > 0), [])
            AS indicators
    FROM filled_text LEFT JOIN vocabulary USING (column_name, category)
    GROUP BY cust_key
),
wide_cells AS (
    SELECT cust_key, column_name, x FROM filled_numbers WHERE column_name <> 'churn_score'
    UNION ALL
    SELECT cust_key, indicator_name, (t.category = v.category)::DOUBLE
    FROM filled_text t JOIN vocabulary v USING (column_name)
    WHERE category_code > 0
)
