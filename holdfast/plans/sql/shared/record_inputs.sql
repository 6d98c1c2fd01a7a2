inputs AS (
    SELECT *
    FROM (SELECT record_id AS id, COLUMNS(* EXCLUDE record_id)::DOUBLE FROM feature_records)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE id)))
)
