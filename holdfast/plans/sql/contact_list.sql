WITH ${ranked_scores}
SELECT model_name, cust_key, k AS contact_rank, customerid, score, 20 * score - 5 AS expected_profit
FROM ranked_scores
JOIN (${profit_summary}) USING (model_name)
LEFT JOIN (SELECT DISTINCT cust_key, customerid FROM subscribers) USING (cust_key)
WHERE k <= k_at_max
