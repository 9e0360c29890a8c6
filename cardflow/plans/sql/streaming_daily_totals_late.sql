, d AS (SELECT TRY_CAST(YEAR || '-' || MONTH || '-' || DAY AS DATE) AS DATE, RECEIVED_AT, CENTS, TRANSACTION_VALUE
        FROM tp),
m AS (SELECT *, RECEIVED_AT < timezone('UTC', CAST(DATE + 3 AS TIMESTAMP)) AS on_time FROM d WHERE DATE IS NOT NULL)
SELECT DATE, count(*) FILTER (WHERE on_time) AS ON_TIME_COUNT,
       sum(CENTS) FILTER (WHERE on_time) / 100.0 AS ON_TIME_VALUE,
       count(*) FILTER (WHERE NOT on_time) AS LATE_COUNT
FROM m GROUP BY DATE
