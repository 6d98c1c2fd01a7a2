WITH ${uploads}
SELECT
    file_id,
    len(files.missing_columns) = 0 AS accepted,
    files.missing_columns,
    count(*) FILTER (lands AND len(files.missing_columns) = 0) AS rows_landed,
    count(*) FILTER (NOT lands AND len(files.missing_columns) = 0) AS rows_quarantined
FROM files LEFT JOIN records USING (file_id)
GROUP BY file_id, files.missing_columns
