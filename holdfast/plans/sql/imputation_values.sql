WITH ${cleaning}
SELECT column_name, count(*) - count(x) AS n_missing, median_value, NULL AS mode_value
FROM number_cells JOIN medians USING (column_name)
GROUP BY ALL
UNION ALL
SELECT column_name, count(*) - count(v), NULL, mode_value
FROM text_cells LEFT JOIN modes USING (column_name)
GROUP BY ALL
