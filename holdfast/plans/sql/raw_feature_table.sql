WITH numbered AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_no,
        * REPLACE (
            tenure::DOUBLE AS tenure,
            if(isfinite(monthlycharges), monthlycharges, NULL) AS monthlycharges,
            if(isfinite(${total_charges}), ${total_charges}, NULL) AS totalcharges
        )
    FROM subscribers
),
repaired AS (
    SELECT
        * REPLACE (
            coalesce(tenure, median(tenure) OVER ()) AS tenure,
            coalesce(monthlycharges, median(monthlycharges) OVER ()) AS monthlycharges,
            coalesce(totalcharges, median(totalcharges) OVER ()) AS totalcharges
        ),
        if(contract IS NULL, -1, dense_rank() OVER (ORDER BY contract NULLS LAST) - 1) AS code
    FROM numbered
),
cells AS (
    SELECT
        row_no,
        column_name,
        CASE
            WHEN count(DISTINCT v) OVER (PARTITION BY column_name) <> 2 THEN coalesce(v, '0')
            WHEN lower(regexp_replace(v, ${padding}, '', 'g')) = 'yes' THEN '1'
            ELSE '0'
        END AS v
    FROM (SELECT row_no, ${category_columns} FROM numbered)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
),
categories AS (FROM cells PIVOT (max(v) FOR column_name IN (${category_columns})))
SELECT
    cust_key,
    coalesce(tenure, 0) AS tenure,
    coalesce(monthlycharges, 0) AS monthlycharges,
    coalesce(totalcharges, 0) AS totalcharges,
    coalesce(seniorcitizen, 0) AS seniorcitizen,
    categories.* EXCLUDE row_no,
    coalesce(treatment, 0) AS treatment,
    coalesce(if(tenure > 0, totalcharges / tenure, monthlycharges), 0) AS avg_monthly_value,
    code::INT AS contract_type,
    ${churn_flag} AS churn_flag
FROM repaired JOIN categories USING (row_no)
