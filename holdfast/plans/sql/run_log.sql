WITH ${metric_documents}
SELECT run_id, entry.key AS metric, finished_at, ${entry_number} AS metric_value
FROM documents, json_each(document) AS entry
QUALIFY row_number() OVER (PARTITION BY run_id, entry.key ORDER BY entry.id DESC) = 1
    AND metric_value IS NOT NULL
