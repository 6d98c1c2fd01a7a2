WITH mart AS (SELECT DISTINCT cust_key, ${mart_columns} FROM subscribers)
SELECT mart.*, ${session_columns}
FROM mart LEFT JOIN telemetry_sessions ON telemetry_sessions.customer_id = cust_key
GROUP BY ALL
