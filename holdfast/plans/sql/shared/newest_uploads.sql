named AS (
    SELECT file_id, record_no, normal_name, first(field ORDER BY column_position) AS field
    FROM cells SEMI JOIN (FROM files WHERE len(missing_columns) = 0) USING (file_id)
    WHERE record_no IS NOT NULL
    GROUP BY ALL
),
winners AS (
    SELECT file_id, record_no, field AS customerid
    FROM named JOIN extract_files USING (file_id)
    WHERE normal_name = 'customerid' AND regexp_replace(field, ${padding}, '', 'g') <> ''
    QUALIFY row_number()
        OVER (PARTITION BY field ORDER BY uploaded_at DESC, file_id DESC, record_no DESC) = 1
),
newest AS (SELECT customerid, normal_name, field FROM named JOIN winners USING (file_id, record_no))
