-- Rows, accuracy and weighted F1 per model and UTC scoring day.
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
), levels AS (SELECT * FROM (VALUES ('High Risk'), ('Medium Risk'), ('No Risk')) t(lvl)), d AS (SELECT *, CAST(timezone('UTC', SCORED_AT) AS DATE) AS score_date FROM ev),
per AS (
  SELECT d.model, d.score_date, l.lvl,
         sum(CASE WHEN d.truth = l.lvl AND d.prediction = l.lvl THEN 1 ELSE 0 END) AS tp,
         sum(CASE WHEN d.prediction = l.lvl THEN 1 ELSE 0 END) AS pred,
         sum(CASE WHEN d.truth = l.lvl THEN 1 ELSE 0 END) AS support
  FROM d CROSS JOIN levels l GROUP BY d.model, d.score_date, l.lvl
), prf AS (
  SELECT *, CASE WHEN pred = 0 THEN 0.0 ELSE tp / CAST(pred AS DOUBLE) END AS p,
            CASE WHEN support = 0 THEN 0.0 ELSE tp / CAST(support AS DOUBLE) END AS r
  FROM per
), f AS (
  SELECT model, score_date,
         sum(support * CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END) / sum(support) AS f1_weighted
  FROM prf GROUP BY model, score_date
), a AS (
  SELECT model, score_date, count(*) AS n_rows,
         avg(CASE WHEN truth = prediction THEN 1.0 ELSE 0.0 END) AS accuracy
  FROM d GROUP BY model, score_date
)
SELECT a.model, a.score_date, a.n_rows, a.accuracy, f.f1_weighted
FROM a JOIN f ON a.model = f.model AND a.score_date = f.score_date
