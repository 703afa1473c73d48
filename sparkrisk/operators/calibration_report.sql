-- Mean predicted and observed share by model, class and tenth of the probability.
WITH risk AS (
  SELECT ID,
         round(coalesce(sum(
           CAST(CASE STATUS WHEN '0' THEN 0 WHEN 'C' THEN 0 WHEN '1' THEN 1 WHEN 'X' THEN 1
                            WHEN '2' THEN 2 WHEN '3' THEN 3 WHEN '5' THEN 5 END AS DOUBLE)
           * CASE WHEN MONTHS_BALANCE = 1 THEN NULL
                  ELSE CAST(1 AS DOUBLE) / CAST(1 - MONTHS_BALANCE AS DOUBLE) END), 0), 9) AS risk_score
  FROM credit_record WHERE ID IS NOT NULL GROUP BY ID
), risk_levels AS (
  SELECT ID, CASE WHEN risk_score <= 1.5 THEN 'No Risk' WHEN risk_score <= 3.5 THEN 'Medium Risk' ELSE 'High Risk' END AS risk_level
  FROM risk
), ok AS (
  SELECT DISTINCT * FROM score_log
  WHERE P_HIGH IS NOT NULL AND P_MEDIUM IS NOT NULL AND P_NO_RISK IS NOT NULL AND PREDICTED_LEVEL IS NOT NULL
), long AS (
  SELECT MODEL AS model, risk_level, c.class AS class, c.p AS p
  FROM ok JOIN risk_levels USING (ID), unnest([{'class': 'High Risk', 'p': P_HIGH}, {'class': 'Medium Risk', 'p': P_MEDIUM},
                                               {'class': 'No Risk', 'p': P_NO_RISK}]) t(c)
)
SELECT model, class, CAST(least(floor(p * 10), 9) AS INTEGER) AS bin, count(*) AS n_rows, CAST(sum(CAST(p AS DECIMAL(18, 9))) AS DOUBLE) / count(*) AS mean_probability,
       avg(CAST(risk_level = class AS INTEGER)) AS observed_share
FROM long GROUP BY ALL
