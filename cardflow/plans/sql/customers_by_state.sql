SELECT CUST_STATE, count(*) AS CUSTOMER_COUNT FROM cc GROUP BY CUST_STATE
ORDER BY CUSTOMER_COUNT DESC, CUST_STATE ASC NULLS LAST
