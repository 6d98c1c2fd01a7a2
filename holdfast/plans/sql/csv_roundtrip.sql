SELECT
    cust_key,
    nullif(customerid, '') AS customerid,
    tenure,
    monthlycharges,
    nullif(totalcharges, '') AS totalcharges,
    seniorcitizen,
    nullif(COLUMNS(* EXCLUDE (
        cust_key, customerid, tenure, monthlycharges, totalcharges, seniorcitizen, treatment,
        churn_score, churn_reason
    )), ''),
    treatment,
    churn_score,
    nullif(churn_reason, '') AS churn_reason
FROM subscribers
