count(session_ts) AS sess_count,
avg(pages_viewed) AS pages_mean,
coalesce(sum(session_minutes) FILTER (isfinite(session_minutes)), 0) AS minutes_sum,
coalesce(sum(payment_failure), 0)::BIGINT AS pay_fail_sum,
coalesce(sum(support_ticket), 0)::BIGINT AS support_sum,
coalesce(sum(add_on_click), 0)::BIGINT AS add_on_sum
