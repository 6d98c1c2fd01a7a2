SELECT
    cust_key,
    customerid AS customer_id,
    CASE churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS churn,
    tenure AS tenure_months,
    try_cast(monthlycharges::VARCHAR AS DECIMAL(18, 2)) AS monthly_charges,
    try_cast(regexp_extract(totalcharges, ${decimal_text}, 1) AS DECIMAL(18, 2)) AS total_charges,
    contract,
    paperlessbilling AS paperless_billing,
    paymentmethod AS payment_method,
    internetservice AS internet_service,
    onlinesecurity AS online_security,
    onlinebackup AS online_backup,
    deviceprotection AS device_protection,
    techsupport AS tech_support,
    streamingtv AS streaming_tv,
    streamingmovies AS streaming_movies,
    phoneservice AS phone_service,
    multiplelines AS multiple_lines,
    gender,
    seniorcitizen,
    partner,
    dependents,
    (monthly_charges IS NULL) <> (monthlycharges IS NULL)
        OR (total_charges IS NULL) <> (totalcharges IS NULL) AS cast_failed
FROM subscribers
