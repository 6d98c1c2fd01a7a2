current_cells AS (
    FROM (SELECT 0 AS period, ${drift_columns} FROM subscriber_snapshots)
    UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE period)))
)
