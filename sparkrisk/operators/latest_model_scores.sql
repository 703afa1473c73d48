-- Latest successful score per applicant and model.
WITH ok AS (
  SELECT DISTINCT * FROM score_log
  WHERE P_HIGH IS NOT NULL AND P_MEDIUM IS NOT NULL AND P_NO_RISK IS NOT NULL AND PREDICTED_LEVEL IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY ID, MODEL
              ORDER BY SCORED_AT DESC, P_HIGH DESC, P_MEDIUM DESC, P_NO_RISK DESC, PREDICTED_LEVEL DESC) AS rn
  FROM ok
)
SELECT ID, MODEL, timezone('UTC', SCORED_AT) AS SCORED_AT, P_HIGH, P_MEDIUM, P_NO_RISK, PREDICTED_LEVEL
FROM r WHERE rn = 1
