WITH ${ranked_scores}
SELECT model_name, k, k / n AS contact_rate, 20 * risk - 5 * k AS profit
FROM ranked_scores
WHERE k * 10 <= n * 3
