WITH ${raw_numbers}
SELECT
    a.column_name AS col_a,
    b.column_name AS col_b,
    count(a.x + b.x) AS n_pairs,
    nullif(corr(a.x, b.x), 'NaN') AS correlation
FROM raw_numbers a JOIN raw_numbers b USING (row_no)
GROUP BY ALL
