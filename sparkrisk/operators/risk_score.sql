-- Per-ID risk score and level.
WITH risk AS (
  SELECT ID,
         round(coalesce(sum(
           CAST(CASE STATUS WHEN '0' THEN 0 WHEN 'C' THEN 0 WHEN '1' THEN 1 WHEN 'X' THEN 1
                            WHEN '2' THEN 2 WHEN '3' THEN 3 WHEN '5' THEN 5 END AS DOUBLE)
           * CASE WHEN MONTHS_BALANCE = 1 THEN NULL
                  ELSE CAST(1 AS DOUBLE) / CAST(1 - MONTHS_BALANCE AS DOUBLE) END), 0), 9) AS risk_score
  FROM credit_record WHERE ID IS NOT NULL GROUP BY ID
), risk_levels AS (
  SELECT ID, risk_score,
         CASE WHEN risk_score <= 1.5 THEN 'No Risk'
              WHEN risk_score <= 3.5 THEN 'Medium Risk' ELSE 'High Risk' END AS risk_level
  FROM risk
)
SELECT ID, risk_score, risk_level FROM risk_levels
