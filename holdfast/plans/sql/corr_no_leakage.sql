WITH ${cleaning}
SELECT a.column_name AS col_a, b.column_name AS col_b, nullif(corr(a.x, b.x), 'NaN') AS correlation
FROM wide_cells a JOIN wide_cells b USING (cust_key)
WHERE a.column_name < b.column_name
GROUP BY ALL
