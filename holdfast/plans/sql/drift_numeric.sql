WITH ${all_exports},
${drift_measures}
SELECT feature, n_reference, n_current, ks_statistic, wasserstein, normed_distance, drifted
FROM measures
WHERE kind = 'numeric'
