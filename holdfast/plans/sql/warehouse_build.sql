SELECT cust_key, ${mart_columns} FROM subscribers
