CASE
    WHEN contains(lower(contract), 'two year') THEN 2
    WHEN contains(lower(contract), 'one year') THEN 1
    ELSE 0
END
