-- IDs present in exactly one of applications and history.
WITH a AS (SELECT ID, count(*) AS n FROM application_record WHERE ID IS NOT NULL GROUP BY ID),
c AS (SELECT ID, count(*) AS n FROM credit_record WHERE ID IS NOT NULL GROUP BY ID)
SELECT a.ID, 'application_only' AS side, a.n AS n_rows FROM a WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.ID = a.ID)
UNION ALL
SELECT c.ID, 'history_only', c.n FROM c WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.ID = c.ID)
