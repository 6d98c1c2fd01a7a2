WITH ${monthly_exports},
${drift_measures}
SELECT period AS month_start, feature, n_current, js_distance, drifted
FROM measures
WHERE kind = 'categorical'
