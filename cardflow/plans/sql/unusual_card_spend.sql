, now AS (
  SELECT * FROM ct WHERE TRANSACTION_ID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY RECEIVED_AT DESC, TRANSACTION_VALUE DESC NULLS LAST,
      TIMEID DESC NULLS LAST, CUST_CC_NO DESC NULLS LAST, CUST_SSN DESC NULLS LAST, BRANCH_CODE DESC NULLS LAST,
      TRANSACTION_TYPE DESC NULLS LAST) = 1
), past AS (
  SELECT t.TRANSACTION_ID, t.CUST_CC_NO, t.TIMEID, t.TRANSACTION_VALUE, count(*) AS N, avg(h.TRANSACTION_VALUE) AS M,
         stddev_samp(h.TRANSACTION_VALUE) AS S
  FROM now t JOIN now h ON h.CUST_CC_NO = t.CUST_CC_NO AND h.TIMEID < t.TIMEID AND h.TRANSACTION_VALUE IS NOT NULL
  WHERE t.TRANSACTION_VALUE IS NOT NULL GROUP BY ALL
)
SELECT TRANSACTION_ID, CUST_CC_NO, TIMEID, TRANSACTION_VALUE, N AS PRIOR_COUNT, M AS PRIOR_MEAN, S AS PRIOR_STDDEV,
       (TRANSACTION_VALUE - M) / S AS SCORE
FROM past WHERE N >= 10 AND S > 0 AND (TRANSACTION_VALUE - M) / S > 4
