WITH ${uploads},
leftmost AS (
    SELECT
        file_id,
        normal_name AS target_column,
        column_position,
        count(field) = count(*) FILTER (number IN (0, 1)) AS is_flag
    FROM cells
    GROUP BY file_id, normal_name, column_position
    QUALIFY row_number() OVER (PARTITION BY file_id, normal_name ORDER BY column_position) = 1
),
targets AS (
    FROM leftmost
    WHERE target_column IN ('churn', 'churn_flag')
        OR (starts_with(target_column, 'churn_') AND is_flag)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY file_id
        ORDER BY target_column <> 'churn', target_column <> 'churn_flag', column_position
    )
),
target_cells AS (
    SELECT file_id, record_no, target_column, field AS churn, number
    FROM cells JOIN targets USING (file_id, column_position)
)
SELECT
    file_id,
    record_no,
    target_column,
    CASE
        WHEN target_column = 'churn' THEN ${churn_flag}
        WHEN number IN (0, 1) THEN number::INT
    END AS churn_flag
FROM records LEFT JOIN target_cells USING (file_id, record_no)
WHERE lands
