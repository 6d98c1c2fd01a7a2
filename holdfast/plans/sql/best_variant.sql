WITH ${metric_documents},
entries AS (
    SELECT
        run_id,
        document,
        entry.key,
        entry.value,
        entry.id,
        first(entry.type) OVER (PARTITION BY run_id ORDER BY entry.id) = 'OBJECT' AS is_nested
    FROM documents, json_each(document) AS entry
),
candidates AS (
    SELECT run_id, key AS variant_name, value AS metrics, id FROM entries WHERE is_nested
    UNION ALL
    SELECT DISTINCT run_id, NULL, document::JSON, 0 FROM entries WHERE NOT is_nested
)
SELECT
    run_id,
    variant_name,
    count(*) OVER (PARTITION BY run_id)::INT AS n_candidates,
    (metrics ->> 'auc')::DOUBLE AS auc,
    if(
        json_type(metrics, '$.logloss') IN ('UBIGINT', 'BIGINT', 'DOUBLE'),
        try_cast(metrics ->> 'logloss' AS DOUBLE),
        NULL
    ) AS logloss
FROM candidates
WHERE json_type(metrics, '$.auc') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY auc DESC, id) = 1
