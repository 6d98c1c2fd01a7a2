SELECT customer_id, ${session_columns}, max(load_date) AS last_load_date
FROM telemetry_sessions
WHERE customer_id IS NOT NULL
GROUP BY customer_id
