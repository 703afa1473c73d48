-- Data-quality checks over the history feed, counting rows.
WITH g AS (SELECT count(*) AS n FROM credit_record GROUP BY ID, MONTHS_BALANCE, STATUS, REPORTED_AT),
m AS (SELECT count(*) AS n, count(DISTINCT STATUS) + max(CASE WHEN STATUS IS NULL THEN 1 ELSE 0 END) AS k
      FROM credit_record GROUP BY ID, MONTHS_BALANCE)
SELECT 'total' AS "check", CAST(count(*) AS BIGINT) AS n_rows FROM credit_record
UNION ALL SELECT 'invalid_status', CAST(count(*) AS BIGINT) FROM credit_record
  WHERE STATUS IS NULL OR STATUS NOT IN ('0', '1', '2', '3', '4', '5', 'C', 'X')
UNION ALL SELECT 'invalid_month', CAST(count(*) AS BIGINT) FROM credit_record WHERE MONTHS_BALANCE > 0
UNION ALL SELECT 'exact_repeat', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM g
UNION ALL SELECT 'conflicting_month', CAST(coalesce(sum(n), 0) AS BIGINT) FROM m WHERE k > 1
UNION ALL SELECT 'orphan', CAST(count(*) AS BIGINT) FROM credit_record c
  WHERE NOT EXISTS (SELECT 1 FROM application_record a WHERE a.ID = c.ID)
UNION ALL SELECT 'late', CAST(count(*) AS BIGINT) FROM credit_record WHERE (MONTHS_BALANCE <= 0 AND (epoch_us(REPORTED_AT) - epoch_us(TIMESTAMP '2027-01-01' + to_months(MONTHS_BALANCE))) > CAST(30 AS BIGINT) * 86400 * 1000000)
