WITH ${requests}
SELECT
    date_trunc('hour', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    count(*) AS n_requests,
    count(*) FILTER (NOT accepted) AS n_rejected,
    count(*) FILTER (bad_fields = ['payload']) AS n_unreadable,
    n_rejected / n_requests AS reject_rate
FROM verdicts
GROUP BY hour_start
