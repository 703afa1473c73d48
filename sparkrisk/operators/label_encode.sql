-- Sorted-position codes and row counts of the categorical application columns.
WITH long AS (
  SELECT 'CODE_GENDER' AS column_name, CODE_GENDER AS value FROM application_record
  UNION ALL SELECT 'FLAG_OWN_CAR', FLAG_OWN_CAR FROM application_record
  UNION ALL SELECT 'FLAG_OWN_REALTY', FLAG_OWN_REALTY FROM application_record
  UNION ALL SELECT 'NAME_INCOME_TYPE', NAME_INCOME_TYPE FROM application_record
  UNION ALL SELECT 'NAME_EDUCATION_TYPE', NAME_EDUCATION_TYPE FROM application_record
  UNION ALL SELECT 'NAME_FAMILY_STATUS', NAME_FAMILY_STATUS FROM application_record
  UNION ALL SELECT 'NAME_HOUSING_TYPE', NAME_HOUSING_TYPE FROM application_record
  UNION ALL SELECT 'OCCUPATION_TYPE', OCCUPATION_TYPE FROM application_record
), c AS (SELECT column_name, value, count(*) AS n_rows FROM long WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "binary") - 1 AS INTEGER) AS code,
       n_rows
FROM c
