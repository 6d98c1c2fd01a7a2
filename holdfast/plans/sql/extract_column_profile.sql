WITH ${uploads}
SELECT
    file_id,
    column_position,
    raw_name,
    normal_name,
    count(*) OVER (PARTITION BY file_id, normal_name) > 1 AS name_clash,
    CASE
        WHEN count(field) = 0 THEN 'empty'
        WHEN count(field) > count(*) FILTER (isfinite(number)) THEN 'text'
        WHEN bool_or(regexp_matches(field, '[.eE]')) THEN 'number'
        ELSE 'integer'
    END AS inferred_type,
    count(record_no) AS n_records,
    count(record_no) - count(field) AS n_missing
FROM cells
GROUP BY file_id, column_position, raw_name, normal_name
