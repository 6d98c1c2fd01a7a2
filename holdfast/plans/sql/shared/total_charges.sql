try_cast(regexp_extract(totalcharges, ${decimal_text}, 1) AS DOUBLE)
