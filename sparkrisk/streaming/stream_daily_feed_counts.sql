-- Rows, distinct IDs, invalid and late rows per UTC arrival day.
SELECT CAST(timezone('UTC', REPORTED_AT) AS DATE) AS report_date, count(*) AS n_rows, count(DISTINCT ID) AS n_ids,
       CAST(sum(CASE WHEN MONTHS_BALANCE > 0 OR STATUS IS NULL
                       OR STATUS NOT IN ('0', '1', '2', '3', '4', '5', 'C', 'X') THEN 1 ELSE 0 END) AS BIGINT) AS n_invalid,
       CAST(sum(CASE WHEN MONTHS_BALANCE <= 0 AND (epoch_us(REPORTED_AT)
                  - epoch_us(TIMESTAMP '2027-01-01' + to_months(MONTHS_BALANCE))) > CAST(30 AS BIGINT) * 86400 * 1000000
                THEN 1 ELSE 0 END) AS BIGINT) AS n_late
FROM credit_record GROUP BY 1
