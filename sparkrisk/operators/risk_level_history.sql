-- Risk score and level of every ID at the end of each month since its first one.
WITH c AS (
  SELECT ID, MONTHS_BALANCE AS m,
         CAST(CASE STATUS WHEN '0' THEN 0 WHEN 'C' THEN 0 WHEN '1' THEN 1 WHEN 'X' THEN 1
                          WHEN '2' THEN 2 WHEN '3' THEN 3 WHEN '5' THEN 5 END AS DOUBLE) AS w
  FROM credit_record WHERE MONTHS_BALANCE <= 0
), months AS (SELECT ID, CAST(unnest(range(min(m), 1)) AS INTEGER) AS month FROM c GROUP BY ID), scores AS (
  SELECT months.ID, month, round(coalesce(sum(w / (1 + month - m)), 0), 9) AS risk_score
  FROM months JOIN c ON c.ID = months.ID AND c.m <= month GROUP BY ALL
)
SELECT *, CASE WHEN risk_score <= 1.5 THEN 'No Risk' WHEN risk_score <= 3.5 THEN 'Medium Risk' ELSE 'High Risk' END AS risk_level
FROM scores
