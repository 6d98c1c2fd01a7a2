customerid AS customer_id,
CASE churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS churn,
tenure AS tenure_months,
try_cast(monthlycharges::VARCHAR AS DECIMAL(18, 2)) AS monthly_charges,
try_cast(regexp_extract(totalcharges, ${decimal_text}, 1) AS DECIMAL(18, 2)) AS total_charges,
if(tenure > 0, total_charges::DOUBLE / tenure, NULL) AS avg_monthly_spend,
if(contract IN ('One year', 'Two year'), 1, 0) AS is_long_contract,
if(contains(lower(paymentmethod), 'electronic check'), 1, 0) AS is_electronic_check,
if(paperlessbilling = 'Yes', 1, 0) AS is_paperless_billing,
if(internetservice = 'Fiber optic', 1, 0) AS has_fiber_internet,
if(onlinesecurity = 'Yes', 1, 0) AS has_online_security,
if(techsupport = 'Yes', 1, 0) AS has_tech_support,
if(streamingtv = 'Yes', 1, 0) AS has_streaming_tv,
if(streamingmovies = 'Yes', 1, 0) AS has_streaming_movies
