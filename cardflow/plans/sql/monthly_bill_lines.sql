SELECT * EXCLUDE (CENTS) FROM tp WHERE CUST_CC_NO = '9300000000000001' AND YEAR = 2020 AND MONTH = 3
