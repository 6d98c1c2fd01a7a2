WITH ${uploads},
${newest_uploads},
grid AS (
    SELECT
        customerid,
        normal_name AS name,
        if(regexp_replace(field, ${padding}, '', 'g') = '', NULL, field) AS v,
        try_cast(regexp_extract(field, ${decimal_text}, 1) AS DOUBLE) AS parsed,
        if(isfinite(parsed), parsed, NULL) AS x
    FROM (SELECT customerid, normal_name FROM winners, (SELECT DISTINCT normal_name FROM newest))
    LEFT JOIN newest USING (customerid, normal_name)
    WHERE normal_name NOT IN ('cust_key', 'customerid') AND NOT starts_with(normal_name, 'churn_')
),
kinds AS (
    SELECT
        name,
        name IN ('tenure', 'monthlycharges', 'totalcharges')
            OR (name <> 'churn' AND count(x) = count(v)) AS is_number,
        median(x) AS median_value,
        min(v) AS first_category
    FROM grid
    GROUP BY name
),
modes AS (
    SELECT name, first(v ORDER BY n DESC, v) AS mode_value
    FROM (SELECT name, v, count(v) AS n FROM grid GROUP BY ALL)
    GROUP BY name
),
filled AS (
    SELECT * REPLACE (coalesce(v, mode_value) AS v, coalesce(x, median_value) AS x)
    FROM grid JOIN kinds USING (name) JOIN modes USING (name)
),
customers AS (
    SELECT
        customerid,
        list({'name': name, 'x': x}) FILTER (is_number) AS given,
        max(x) FILTER (name = 'tenure') AS tenure,
        max(x) FILTER (name = 'monthlycharges') AS monthly,
        max(x) FILTER (name = 'totalcharges') AS total,
        max(v) FILTER (name = 'churn') AS churn,
        list(DISTINCT replace(lower(regexp_replace(name || '_' || v, ${padding}, '', 'g')), ' ', '_'))
            FILTER (NOT is_number AND name <> 'churn' AND v > first_category) AS flags
    FROM filled
    GROUP BY customerid
),
complete AS (
    SELECT
        *,
        list_sort(list_append(
            given, {'name': 'avg_monthly_value', 'x': if(tenure > 0, total / tenure, monthly)}
        )) AS numbers
    FROM customers
)
SELECT
    customerid,
    list_transform(numbers, lambda number: number.name) AS number_names,
    list_transform(numbers, lambda number: coalesce(number.x, 0)) AS number_values,
    list_sort(coalesce(flags, [])) AS indicators,
    ${churn_flag} AS churn_flag
FROM complete
