-- Late rows and the largest delay per reported month.
WITH d AS (
  SELECT MONTHS_BALANCE,
         (epoch_us(REPORTED_AT) - epoch_us(TIMESTAMP '2027-01-01' + to_months(MONTHS_BALANCE))) / 1e6 AS delay_s
  FROM credit_record WHERE MONTHS_BALANCE <= 0
)
SELECT MONTHS_BALANCE, count(*) AS n_rows,
       CAST(sum(CASE WHEN delay_s > 30 * 86400 THEN 1 ELSE 0 END) AS BIGINT) AS n_late,
       max(delay_s) / 86400.0 AS max_delay_days,
       sum(CASE WHEN delay_s > 30 * 86400 THEN 1 ELSE 0 END) / CAST(count(*) AS DOUBLE) AS share_late
FROM d GROUP BY MONTHS_BALANCE
