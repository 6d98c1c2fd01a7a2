WITH RECURSIVE newest AS MATERIALIZED (
    FROM (FROM subscriber_snapshots UNION ALL BY NAME FROM subscribers)
    QUALIFY row_number() OVER (PARTITION BY cust_key ORDER BY exported_at DESC NULLS LAST) = 1
),
number_cells AS (
    FROM (SELECT cust_key, ${numeric_columns} FROM newest)
    UNPIVOT INCLUDE NULLS (x FOR name IN (tenure, monthlycharges, totalcharges, seniorcitizen))
),
text_cells AS (
    SELECT *, name IN ('paperlessbilling', 'partner', 'dependents', 'phoneservice') AS is_yes_no
    FROM (SELECT cust_key, ${category_columns} FROM newest)
    UNPIVOT INCLUDE NULLS (v FOR name IN (COLUMNS(* EXCLUDE cust_key)))
    WHERE v IS NOT NULL OR name NOT IN ('contract', 'internetservice', 'paymentmethod', 'gender')
),
inputs AS MATERIALIZED (
    SELECT cust_key AS id, name AS feature, if(isfinite(x), x, 0) AS x FROM number_cells
    UNION ALL
    SELECT
        cust_key,
        if(is_yes_no, name, replace(lower(name || '_' || coalesce(v, 'No')), ' ', '_')),
        if(NOT is_yes_no OR v = 'Yes', 1, 0)
    FROM text_cells
),
used_trees AS (FROM model_trees WHERE model_name IN ('churn', 'treated', 'control')),
${tree_walk},
scores AS (
    SELECT
        id AS cust_key,
        max(margin) FILTER (model_name = 'churn') AS churn_margin,
        max(probability) FILTER (model_name = 'churn') AS churn_prob,
        max(probability) FILTER (model_name = 'treated')
            - max(probability) FILTER (model_name = 'control') AS uplift
    FROM probabilities
    GROUP BY id
)
SELECT
    cust_key,
    customerid,
    exported_at,
    churn_prob,
    uplift,
    row_number() OVER (ORDER BY round(churn_margin, 9) DESC, cust_key) AS risk_rank,
    20 * churn_prob - 5 AS expected_profit,
    expected_profit > 0 AND risk_rank <= count(*) OVER () * 3 // 10 AS contact
FROM newest JOIN scores USING (cust_key)
