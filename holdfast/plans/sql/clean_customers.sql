WITH ${cleaning}
SELECT
    cust_key,
    if(regexp_replace(customerid, ${padding}, '', 'g') = '', NULL, customerid) AS customerid,
    clean_numbers.* EXCLUDE cust_key,
    clean_text.churn,
    if(regexp_replace(churn_reason, ${padding}, '', 'g') = '', NULL, churn_reason) AS churn_reason,
    indicators
FROM customers JOIN clean_numbers USING (cust_key) JOIN clean_text USING (cust_key)
