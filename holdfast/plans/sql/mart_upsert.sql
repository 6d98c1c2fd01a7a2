SELECT cust_key, exported_at, ${mart_columns}
FROM (FROM subscriber_snapshots UNION ALL BY NAME FROM subscribers)
QUALIFY row_number() OVER (PARTITION BY cust_key ORDER BY exported_at DESC NULLS LAST) = 1
