WITH ${requests},
current_cells AS (
    SELECT 0 AS period, lower(field) AS feature, if(kind = 'number', number::VARCHAR, string) AS v
    FROM accepted_fields
    WHERE kind <> 'id'
),
${drift_measures}
SELECT feature, kind, n_reference, n_current, distance, drifted FROM measures
