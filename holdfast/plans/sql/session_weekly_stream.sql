SELECT
    customer_id,
    date_trunc('week', session_ts AT TIME ZONE 'UTC')::DATE AS week_start,
    ${session_columns}
FROM (SELECT DISTINCT * EXCLUDE load_date FROM telemetry_sessions)
WHERE customer_id IS NOT NULL AND session_ts IS NOT NULL
GROUP BY ALL
