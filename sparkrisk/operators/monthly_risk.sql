-- Recency weight, status weight and their product per history row.
SELECT ID, MONTHS_BALANCE, STATUS, timezone('UTC', REPORTED_AT) AS REPORTED_AT,
       CASE WHEN MONTHS_BALANCE = 1 THEN NULL
            ELSE CAST(1 AS DOUBLE) / CAST(1 - MONTHS_BALANCE AS DOUBLE) END AS recency_weight,
       CAST(CASE STATUS WHEN '0' THEN 0 WHEN 'C' THEN 0 WHEN '1' THEN 1 WHEN 'X' THEN 1
                        WHEN '2' THEN 2 WHEN '3' THEN 3 WHEN '5' THEN 5 END AS DOUBLE) AS status_weight,
       status_weight * recency_weight AS monthly_risk
FROM credit_record
