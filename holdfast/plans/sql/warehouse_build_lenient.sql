SELECT
    cust_key,
    customerid AS customer_id,
    tenure,
    if(isfinite(monthlycharges), monthlycharges, NULL) AS monthly_charges,
    if(isfinite(${total_charges}), ${total_charges}, NULL) AS total_charges,
    if(churn IN ('Yes', '1', 'true', 'TRUE'), 1, 0) AS churn_flag,
    ${contract_type_code} AS contract_type_code,
    CASE
        WHEN contains(lower(internetservice), 'fiber') THEN 2
        WHEN contains(lower(internetservice), 'dsl') THEN 1
        ELSE 0
    END AS internet_service_code
FROM subscribers
