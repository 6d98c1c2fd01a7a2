WITH layout AS (
    SELECT
        column_name,
        row_number() OVER ()::INT AS column_position,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE subscribers)
),
cells AS (
    SELECT *, if(data_type = 'double' AND isnan(try_cast(v AS DOUBLE)), NULL, v) AS present
    FROM (
        FROM (SELECT COLUMNS(*)::VARCHAR FROM subscribers)
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    )
    JOIN layout USING (column_name)
)
SELECT
    column_name,
    column_position,
    data_type,
    count(*) AS n_rows,
    count(*) OVER ()::INT AS n_columns,
    count(*) - count(present) AS n_missing,
    count(DISTINCT present) AS n_distinct,
    column_name = 'churn' AS is_target
FROM cells
GROUP BY column_name, column_position, data_type
