-- Support-weighted F1 per model.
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
), levels AS (SELECT * FROM (VALUES ('High Risk'), ('Medium Risk'), ('No Risk')) t(lvl)), per AS (
  SELECT m.model, l.lvl AS class,
         sum(CASE WHEN e.truth = l.lvl AND e.prediction = l.lvl THEN 1 ELSE 0 END) AS tp,
         sum(CASE WHEN e.prediction = l.lvl THEN 1 ELSE 0 END) AS pred,
         sum(CASE WHEN e.truth = l.lvl THEN 1 ELSE 0 END) AS support
  FROM (SELECT DISTINCT model FROM ev) m CROSS JOIN levels l JOIN ev e ON e.model = m.model
  GROUP BY m.model, l.lvl
), prf AS (
  SELECT model, class, support,
         CASE WHEN pred = 0 THEN 0.0 ELSE tp / CAST(pred AS DOUBLE) END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE tp / CAST(support AS DOUBLE) END AS recall
  FROM per
), prf1 AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                 ELSE 2 * precision * recall / (precision + recall) END AS f1
  FROM prf
)
SELECT model, CAST(sum(support) AS BIGINT) AS n_rows,
       coalesce(sum(f1 * support) / nullif(sum(support), 0), 0.0) AS f1_weighted
FROM prf1 GROUP BY model
