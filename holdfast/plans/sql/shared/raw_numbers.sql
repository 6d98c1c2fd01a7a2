raw_numbers AS MATERIALIZED (
    SELECT row_no, column_name, if(isfinite(x), x, NULL) AS x
    FROM (SELECT row_number() OVER () AS row_no, ${numeric_columns} FROM subscribers)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
)
