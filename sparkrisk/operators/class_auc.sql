-- Trapezoid ROC area per model and level.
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
), ok AS (
  SELECT DISTINCT * FROM score_log
  WHERE P_HIGH IS NOT NULL AND P_MEDIUM IS NOT NULL AND P_NO_RISK IS NOT NULL
    AND PREDICTED_LEVEL IS NOT NULL
), ev AS (
  SELECT s.MODEL AS model, s.ID, s.SCORED_AT, r.risk_level AS truth, s.PREDICTED_LEVEL AS prediction,
         s.P_HIGH, s.P_MEDIUM, s.P_NO_RISK
  FROM ok s JOIN risk_levels r ON s.ID = r.ID
), levels AS (SELECT * FROM (VALUES ('High Risk'), ('Medium Risk'), ('No Risk')) t(lvl)), long AS (
  SELECT model, 'High Risk' AS class, P_HIGH AS score, truth = 'High Risk' AS is_pos FROM ev
  UNION ALL SELECT model, 'Medium Risk', P_MEDIUM, truth = 'Medium Risk' FROM ev
  UNION ALL SELECT model, 'No Risk', P_NO_RISK, truth = 'No Risk' FROM ev
), pts AS (
  SELECT model, class, score, sum(CASE WHEN is_pos THEN 1 ELSE 0 END) AS pos,
         sum(CASE WHEN is_pos THEN 0 ELSE 1 END) AS neg
  FROM long GROUP BY ALL
), cum AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER (PARTITION BY model, class) AS P, sum(neg) OVER (PARTITION BY model, class) AS N
  FROM pts WINDOW w AS (PARTITION BY model, class ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), auc AS (
  SELECT model, class,
         CASE WHEN max(P) > 0 AND max(N) > 0
              THEN sum(pos * (N - fp + 0.5 * neg)) / (CAST(max(P) AS DOUBLE) * max(N)) END AS auc,
         CAST(max(P) AS BIGINT) AS n_positive
  FROM cum GROUP BY model, class
)
SELECT model, class, auc, n_positive FROM auc
