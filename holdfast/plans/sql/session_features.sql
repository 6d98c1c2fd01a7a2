SELECT customer_id, ${session_columns}
FROM telemetry_sessions
WHERE customer_id IS NOT NULL
GROUP BY customer_id
