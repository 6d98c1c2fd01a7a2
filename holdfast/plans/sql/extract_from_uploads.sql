WITH ${uploads},
${newest_uploads},
typed AS (
    SELECT
        *,
        ('0x' || left(md5(customerid), 16))::UBIGINT::HUGEINT AS digest,
        try_cast(regexp_extract(tenure, ${decimal_text}, 1) AS DOUBLE) AS months,
        try_cast(regexp_extract(monthlycharges, ${decimal_text}, 1) AS DOUBLE) AS charge,
        try_cast(regexp_extract(seniorcitizen, ${decimal_text}, 1) AS DOUBLE) AS senior
    FROM newest
    PIVOT (max(field) FOR normal_name IN (
        tenure, monthlycharges, totalcharges, seniorcitizen, churn, ${category_columns}
    ))
)
SELECT
    (digest - ((digest >> 63) << 64))::BIGINT AS cust_key,
    customerid,
    if(months % 1 = 0, try_cast(months AS INT), NULL) AS tenure,
    if(isfinite(charge), charge, NULL) AS monthlycharges,
    totalcharges,
    if(senior % 1 = 0, try_cast(senior AS INT), NULL) AS seniorcitizen,
    ${category_columns},
    churn
FROM typed
