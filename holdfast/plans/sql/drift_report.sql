WITH ${all_exports},
${drift_measures}
SELECT
    (SELECT count(*) FROM subscribers) AS reference_rows,
    max(current_rows) AS current_rows,
    count(*)::INT AS n_features,
    ${drift_verdict}
FROM measures
