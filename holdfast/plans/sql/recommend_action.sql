SELECT
    request_id,
    customer_id,
    churn_probability,
    churn_probability * 100 - 5 > 0 AS recommend_contact,
    'contact_if_p_churn * value - cost > 0' AS decision_rule,
    churn_probability * 100 - 5 AS expected_profit_if_contact,
    0::DOUBLE AS expected_profit_if_no_contact,
    model_version
FROM (${predict_risk})
