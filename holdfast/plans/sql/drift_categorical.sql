WITH ${all_exports},
${drift_measures}
SELECT feature, n_reference, n_current, n_new_values, js_distance, psi, drifted
FROM measures
WHERE kind = 'categorical'
