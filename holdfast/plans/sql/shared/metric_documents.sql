documents AS (
    SELECT run_id, finished_at, metrics_json AS document
    FROM metric_files
    WHERE json_valid(metrics_json) AND regexp_matches(metrics_json, '^\s*\{')
)
