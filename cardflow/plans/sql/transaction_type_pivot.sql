SELECT CUST_SSN,
  sum(CENTS) FILTER (WHERE TRANSACTION_TYPE = 'Gas') / 100.0 AS GAS,
  sum(CENTS) FILTER (WHERE TRANSACTION_TYPE = 'Food') / 100.0 AS FOOD,
  sum(CENTS) FILTER (WHERE TRANSACTION_TYPE = 'Retail') / 100.0 AS RETAIL,
  sum(CENTS) FILTER (WHERE TRANSACTION_TYPE = 'Travel') / 100.0 AS TRAVEL,
  sum(CENTS) FILTER (WHERE TRANSACTION_TYPE = 'Utilities') / 100.0 AS UTILITIES,
  sum(CENTS) FILTER (WHERE TRANSACTION_TYPE = 'Healthcare') / 100.0 AS HEALTHCARE,
  sum(CENTS) FILTER (WHERE TRANSACTION_TYPE = 'Entertainment') / 100.0 AS ENTERTAINMENT,
  sum(CENTS) FILTER (WHERE TRANSACTION_TYPE = 'Education') / 100.0 AS EDUCATION,
  sum(CENTS) FILTER (WHERE TRANSACTION_TYPE IS NULL OR TRANSACTION_TYPE NOT IN
      ('Gas', 'Food', 'Retail', 'Travel', 'Utilities', 'Healthcare', 'Entertainment', 'Education')) / 100.0 AS OTHER
FROM ct WHERE CUST_SSN IS NOT NULL GROUP BY CUST_SSN
