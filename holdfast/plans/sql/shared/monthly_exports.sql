current_cells AS (
    FROM (
        SELECT date_trunc('month', exported_at AT TIME ZONE 'UTC')::DATE AS period, ${drift_columns}
        FROM subscriber_snapshots
    )
    UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE period)))
)
