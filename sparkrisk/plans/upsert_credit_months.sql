-- The latest valid report of each account-month.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY ID, MONTHS_BALANCE ORDER BY REPORTED_AT DESC, STATUS DESC) AS rn
  FROM credit_record
  WHERE ID IS NOT NULL AND MONTHS_BALANCE <= 0 AND STATUS IN ('0', '1', '2', '3', '4', '5', 'C', 'X')
)
SELECT ID, MONTHS_BALANCE, STATUS, timezone('UTC', REPORTED_AT) AS REPORTED_AT FROM v WHERE rn = 1
