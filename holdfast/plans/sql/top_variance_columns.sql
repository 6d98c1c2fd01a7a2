WITH ${cleaning}
SELECT column_name, var_samp(x) AS sample_variance
FROM wide_cells
GROUP BY column_name
HAVING count(x) > 1
ORDER BY round(sample_variance, 12) DESC, column_name
LIMIT 60
