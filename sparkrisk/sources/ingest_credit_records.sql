-- Distinct valid history rows.
SELECT DISTINCT ID, MONTHS_BALANCE, STATUS, timezone('UTC', REPORTED_AT) AS REPORTED_AT FROM credit_record
WHERE ID IS NOT NULL AND MONTHS_BALANCE IS NOT NULL AND MONTHS_BALANCE <= 0
  AND STATUS IN ('0', '1', '2', '3', '4', '5', 'C', 'X')
