-- Rows and distinct IDs per month and status, with the status's share of the month.
WITH c AS (
  SELECT MONTHS_BALANCE, STATUS, count(*) AS n_rows, count(DISTINCT ID) AS n_ids
  FROM credit_record GROUP BY MONTHS_BALANCE, STATUS
)
SELECT MONTHS_BALANCE, STATUS, n_rows, n_ids,
       n_rows / CAST(sum(n_rows) OVER (PARTITION BY MONTHS_BALANCE) AS DOUBLE) AS share
FROM c
