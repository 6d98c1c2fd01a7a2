SELECT customer_id, request_id, received_at, churn_probability
FROM (${predict_risk}) JOIN score_requests USING (request_id)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY received_at DESC, request_id DESC) = 1
