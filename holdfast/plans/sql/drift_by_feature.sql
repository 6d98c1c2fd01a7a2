WITH ${all_exports},
${drift_measures}
SELECT feature, kind, n_reference, n_current, distance, drifted FROM measures
