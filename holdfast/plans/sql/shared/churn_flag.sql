if(lower(regexp_replace(churn, ${padding}, '', 'g')) IN ('yes', 'true', '1'), 1, 0)
