-- Per-ID profile of reported months.
SELECT ID, min(MONTHS_BALANCE) AS first_month, max(MONTHS_BALANCE) AS last_month,
       count(*) AS n_rows, count(DISTINCT MONTHS_BALANCE) AS n_months,
       coalesce(max(CASE WHEN STATUS IN ('1', '2', '3', '4', '5') THEN STATUS END), '0') AS worst_status,
       count(DISTINCT CASE WHEN STATUS IN ('1', '2', '3', '4', '5') THEN MONTHS_BALANCE END) AS n_overdue_months,
       CAST(sum(CASE WHEN STATUS IN ('0', '1', '2', '3', '4', '5', 'C', 'X') THEN 0 ELSE 1 END) AS BIGINT)
         AS n_invalid_status
FROM credit_record WHERE MONTHS_BALANCE <= 0 GROUP BY ID
