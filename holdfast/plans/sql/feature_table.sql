SELECT
    cust_key,
    coalesce(tenure, 0) AS tenure,
    coalesce(monthlycharges, 0) AS monthlycharges,
    coalesce(totalcharges, 0) AS totalcharges,
    coalesce(seniorcitizen, 0) AS seniorcitizen,
    coalesce(treatment, 0) AS treatment,
    coalesce(if(tenure > 0, totalcharges / tenure, monthlycharges), 0) AS avg_monthly_value,
    list_sort(list_distinct(list_transform(
        indicators,
        lambda name: replace(lower(regexp_replace(name, ${padding}, '', 'g')), ' ', '_')
    ))) AS indicators,
    ${churn_flag} AS churn_flag
FROM (${clean_customers})
