-- Moves between the statuses of consecutive months, from the latest report of each account-month.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY ID, MONTHS_BALANCE ORDER BY REPORTED_AT DESC, STATUS DESC) AS rn
  FROM credit_record
  WHERE ID IS NOT NULL AND MONTHS_BALANCE <= 0 AND STATUS IN ('0', '1', '2', '3', '4', '5', 'C', 'X')
), m AS (SELECT ID, MONTHS_BALANCE, STATUS FROM v WHERE rn = 1), moves AS (
  SELECT a.STATUS AS from_status, b.STATUS AS to_status, count(*) AS n_moves
  FROM m a JOIN m b ON a.ID = b.ID AND b.MONTHS_BALANCE = a.MONTHS_BALANCE + 1 GROUP BY ALL
)
SELECT *, n_moves / sum(n_moves) OVER (PARTITION BY from_status) AS share FROM moves
