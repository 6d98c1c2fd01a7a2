file_lines AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1)::INT - 1 AS record_no
    FROM (
        SELECT
            file_id,
            list_filter(
                string_split_regex(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n'),
                lambda line: line <> ''
            ) AS lines
        FROM extract_files
    )
),
split_lines AS (
    SELECT
        file_id,
        record_no,
        list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        ) AS fields
    FROM file_lines
),
files AS (
    SELECT
        file_id,
        coalesce(fields, []) AS names,
        list_filter(
            ['customerID', 'tenure', 'MonthlyCharges', 'TotalCharges', 'Churn'],
            lambda required: NOT list_contains(coalesce(fields, []), required)
        ) AS missing_columns
    FROM extract_files LEFT JOIN (FROM split_lines WHERE record_no = 0) USING (file_id)
),
records AS (
    SELECT *, len(fields) <= len(names) AS lands
    FROM split_lines JOIN files USING (file_id)
    WHERE record_no > 0
),
file_columns AS (
    SELECT *, replace(lower(regexp_replace(raw_name, ${padding}, '', 'g')), ' ', '_') AS normal_name
    FROM (
        SELECT
            file_id,
            generate_subscripts(names, 1)::INT AS column_position,
            unnest(names) AS raw_name
        FROM files
    )
),
cells AS (
    SELECT
        file_columns.*,
        record_no,
        nullif(fields[column_position], '') AS field,
        try_cast(regexp_extract(field, ${decimal_text}, 1) AS DOUBLE) AS number
    FROM file_columns LEFT JOIN (FROM records WHERE lands) USING (file_id)
)
