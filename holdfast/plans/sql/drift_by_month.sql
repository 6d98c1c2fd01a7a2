WITH ${monthly_exports},
${drift_measures}
SELECT period AS month_start, current_rows, ${drift_verdict}
FROM measures
GROUP BY period, current_rows
