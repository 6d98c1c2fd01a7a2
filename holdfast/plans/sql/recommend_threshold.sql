SELECT DISTINCT
    model_name,
    cust_key,
    score AS churn_risk,
    score * 120 - 20 AS expected_profit,
    if(score >= 0.35 AND expected_profit > 0, 'contact', 'do_not_contact') AS decision,
    0.35::DOUBLE AS threshold
FROM risk_scores
WHERE ${usable_score}
