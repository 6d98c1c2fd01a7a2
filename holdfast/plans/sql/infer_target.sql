WITH ${uploads},
matches AS (
    SELECT
        file_id,
        raw_name AS target_column,
        column_position,
        CASE
            WHEN raw_name = 'Churn' THEN 1
            WHEN raw_name = 'churn' THEN 2
            WHEN count(DISTINCT field) > 2 OR NOT contains(lower(raw_name), 'churn') THEN NULL
            WHEN contains(lower(raw_name), 'yes') THEN 3
            ELSE 4
        END AS matched_rule
    FROM cells
    GROUP BY file_id, raw_name, column_position
),
best AS (
    FROM matches
    WHERE matched_rule IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY matched_rule, column_position) = 1
)
SELECT file_id, target_column, matched_rule FROM files LEFT JOIN best USING (file_id)
