CASE
    WHEN entry.type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN try_cast(entry.value ->> '$' AS DOUBLE)
    WHEN entry.type = 'BOOLEAN' THEN ((entry.value ->> '$') = 'true')::DOUBLE
    WHEN entry.type = 'VARCHAR' THEN list_filter(
        [try_cast(regexp_extract(entry.value ->> '$', ${decimal_text}, 1) AS DOUBLE)],
        lambda x: isfinite(x)
    )[1]
END
