-- Ordinal codes of scoring-request features, fitted on derived applications.
WITH fit AS (SELECT  ID, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY,
       CASE WHEN CNT_CHILDREN > 5 THEN 5 ELSE CNT_CHILDREN END AS CNT_CHILDREN,
       AMT_INCOME_TOTAL, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE,
       DAYS_BIRTH, CASE WHEN DAYS_EMPLOYED <= 0 THEN DAYS_EMPLOYED END AS DAYS_EMPLOYED,
       FLAG_MOBIL, FLAG_WORK_PHONE, FLAG_PHONE, FLAG_EMAIL, OCCUPATION_TYPE,
       CASE WHEN CNT_FAM_MEMBERS > 6 THEN 6.0 ELSE CNT_FAM_MEMBERS END AS CNT_FAM_MEMBERS,
       CAST(floor(-DAYS_BIRTH / 365.0) AS INTEGER) AS AGE,
       CASE WHEN DAYS_EMPLOYED > 0 THEN NULL
            WHEN floor(-DAYS_EMPLOYED / 365.0) BETWEEN 1 AND 5 THEN 'Low Experience'
            WHEN floor(-DAYS_EMPLOYED / 365.0) BETWEEN 6 AND 10 THEN 'Medium Experience'
            WHEN floor(-DAYS_EMPLOYED / 365.0) BETWEEN 11 AND 20 THEN 'High Experience'
            WHEN floor(-DAYS_EMPLOYED / 365.0) > 20 THEN 'Very High Experience' END AS EXPERIENCE_LEVEL
 FROM application_record),
req AS (SELECT REQUEST_ID, timezone('UTC', REQUESTED_AT) AS REQUESTED_AT, ID, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY,
       CASE WHEN CNT_CHILDREN > 5 THEN 5 ELSE CNT_CHILDREN END AS CNT_CHILDREN,
       AMT_INCOME_TOTAL, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE,
       DAYS_BIRTH, CASE WHEN DAYS_EMPLOYED <= 0 THEN DAYS_EMPLOYED END AS DAYS_EMPLOYED, FLAG_MOBIL,
       CASE WHEN FLAG_WORK_PHONE IN ('Y', 'y', '1') THEN 1 WHEN FLAG_WORK_PHONE IN ('N', '0') THEN 0 END AS FLAG_WORK_PHONE,
       CASE WHEN FLAG_PHONE IN ('Y', 'y', '1') THEN 1 WHEN FLAG_PHONE IN ('N', '0') THEN 0 END AS FLAG_PHONE,
       CASE WHEN FLAG_EMAIL IN ('Y', 'y', '1') THEN 1 WHEN FLAG_EMAIL IN ('N', '0') THEN 0 END AS FLAG_EMAIL,
       OCCUPATION_TYPE,
       CASE WHEN CNT_FAM_MEMBERS > 6 THEN 6.0 ELSE CNT_FAM_MEMBERS END AS CNT_FAM_MEMBERS,
       CAST(floor(-DAYS_BIRTH / 365.0) AS INTEGER) AS AGE,
       CASE WHEN DAYS_EMPLOYED > 0 THEN NULL
            WHEN floor(-DAYS_EMPLOYED / 365.0) BETWEEN 1 AND 5 THEN 'Low Experience'
            WHEN floor(-DAYS_EMPLOYED / 365.0) BETWEEN 6 AND 10 THEN 'Medium Experience'
            WHEN floor(-DAYS_EMPLOYED / 365.0) BETWEEN 11 AND 20 THEN 'High Experience'
            WHEN floor(-DAYS_EMPLOYED / 365.0) > 20 THEN 'Very High Experience' END AS EXPERIENCE_LEVEL
FROM (SELECT DISTINCT ON (REQUEST_ID) * FROM scoring_requests WHERE REQUEST_ID IS NOT NULL ORDER BY REQUEST_ID)
),
fit_long AS (
  SELECT 0 AS k, 'CODE_GENDER' AS feature, CAST(NULL AS DOUBLE) AS nval, CODE_GENDER AS sval FROM fit
  UNION ALL SELECT 0 AS k, 'FLAG_OWN_CAR' AS feature, CAST(NULL AS DOUBLE) AS nval, FLAG_OWN_CAR AS sval FROM fit
  UNION ALL SELECT 0 AS k, 'FLAG_OWN_REALTY' AS feature, CAST(NULL AS DOUBLE) AS nval, FLAG_OWN_REALTY AS sval FROM fit
  UNION ALL SELECT 0 AS k, 'CNT_CHILDREN' AS feature, CAST(CNT_CHILDREN AS DOUBLE) AS nval, CAST(NULL AS VARCHAR) AS sval FROM fit
  UNION ALL SELECT 0 AS k, 'AMT_INCOME_TOTAL' AS feature, CAST(AMT_INCOME_TOTAL AS DOUBLE) AS nval, CAST(NULL AS VARCHAR) AS sval FROM fit
  UNION ALL SELECT 0 AS k, 'NAME_INCOME_TYPE' AS feature, CAST(NULL AS DOUBLE) AS nval, NAME_INCOME_TYPE AS sval FROM fit
  UNION ALL SELECT 0 AS k, 'NAME_EDUCATION_TYPE' AS feature, CAST(NULL AS DOUBLE) AS nval, NAME_EDUCATION_TYPE AS sval FROM fit
  UNION ALL SELECT 0 AS k, 'NAME_FAMILY_STATUS' AS feature, CAST(NULL AS DOUBLE) AS nval, NAME_FAMILY_STATUS AS sval FROM fit
  UNION ALL SELECT 0 AS k, 'NAME_HOUSING_TYPE' AS feature, CAST(NULL AS DOUBLE) AS nval, NAME_HOUSING_TYPE AS sval FROM fit
  UNION ALL SELECT 0 AS k, 'FLAG_WORK_PHONE' AS feature, CAST(FLAG_WORK_PHONE AS DOUBLE) AS nval, CAST(NULL AS VARCHAR) AS sval FROM fit
  UNION ALL SELECT 0 AS k, 'FLAG_EMAIL' AS feature, CAST(FLAG_EMAIL AS DOUBLE) AS nval, CAST(NULL AS VARCHAR) AS sval FROM fit
  UNION ALL SELECT 0 AS k, 'OCCUPATION_TYPE' AS feature, CAST(NULL AS DOUBLE) AS nval, OCCUPATION_TYPE AS sval FROM fit
  UNION ALL SELECT 0 AS k, 'CNT_FAM_MEMBERS' AS feature, CAST(CNT_FAM_MEMBERS AS DOUBLE) AS nval, CAST(NULL AS VARCHAR) AS sval FROM fit
  UNION ALL SELECT 0 AS k, 'AGE' AS feature, CAST(AGE AS DOUBLE) AS nval, CAST(NULL AS VARCHAR) AS sval FROM fit
  UNION ALL SELECT 0 AS k, 'EXPERIENCE_LEVEL' AS feature, CAST(NULL AS DOUBLE) AS nval, EXPERIENCE_LEVEL AS sval FROM fit
),
req_long AS (
  SELECT REQUEST_ID, 'CODE_GENDER' AS feature, CAST(NULL AS DOUBLE) AS nval, CODE_GENDER AS sval FROM req
  UNION ALL SELECT REQUEST_ID, 'FLAG_OWN_CAR' AS feature, CAST(NULL AS DOUBLE) AS nval, FLAG_OWN_CAR AS sval FROM req
  UNION ALL SELECT REQUEST_ID, 'FLAG_OWN_REALTY' AS feature, CAST(NULL AS DOUBLE) AS nval, FLAG_OWN_REALTY AS sval FROM req
  UNION ALL SELECT REQUEST_ID, 'CNT_CHILDREN' AS feature, CAST(CNT_CHILDREN AS DOUBLE) AS nval, CAST(NULL AS VARCHAR) AS sval FROM req
  UNION ALL SELECT REQUEST_ID, 'AMT_INCOME_TOTAL' AS feature, CAST(AMT_INCOME_TOTAL AS DOUBLE) AS nval, CAST(NULL AS VARCHAR) AS sval FROM req
  UNION ALL SELECT REQUEST_ID, 'NAME_INCOME_TYPE' AS feature, CAST(NULL AS DOUBLE) AS nval, NAME_INCOME_TYPE AS sval FROM req
  UNION ALL SELECT REQUEST_ID, 'NAME_EDUCATION_TYPE' AS feature, CAST(NULL AS DOUBLE) AS nval, NAME_EDUCATION_TYPE AS sval FROM req
  UNION ALL SELECT REQUEST_ID, 'NAME_FAMILY_STATUS' AS feature, CAST(NULL AS DOUBLE) AS nval, NAME_FAMILY_STATUS AS sval FROM req
  UNION ALL SELECT REQUEST_ID, 'NAME_HOUSING_TYPE' AS feature, CAST(NULL AS DOUBLE) AS nval, NAME_HOUSING_TYPE AS sval FROM req
  UNION ALL SELECT REQUEST_ID, 'FLAG_WORK_PHONE' AS feature, CAST(FLAG_WORK_PHONE AS DOUBLE) AS nval, CAST(NULL AS VARCHAR) AS sval FROM req
  UNION ALL SELECT REQUEST_ID, 'FLAG_EMAIL' AS feature, CAST(FLAG_EMAIL AS DOUBLE) AS nval, CAST(NULL AS VARCHAR) AS sval FROM req
  UNION ALL SELECT REQUEST_ID, 'OCCUPATION_TYPE' AS feature, CAST(NULL AS DOUBLE) AS nval, OCCUPATION_TYPE AS sval FROM req
  UNION ALL SELECT REQUEST_ID, 'CNT_FAM_MEMBERS' AS feature, CAST(CNT_FAM_MEMBERS AS DOUBLE) AS nval, CAST(NULL AS VARCHAR) AS sval FROM req
  UNION ALL SELECT REQUEST_ID, 'AGE' AS feature, CAST(AGE AS DOUBLE) AS nval, CAST(NULL AS VARCHAR) AS sval FROM req
  UNION ALL SELECT REQUEST_ID, 'EXPERIENCE_LEVEL' AS feature, CAST(NULL AS DOUBLE) AS nval, EXPERIENCE_LEVEL AS sval FROM req
),
vocab AS (
  SELECT feature, nval, sval,
         CAST(row_number() OVER (PARTITION BY feature ORDER BY nval, sval COLLATE "binary") - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT feature, nval, sval FROM fit_long WHERE nval IS NOT NULL OR sval IS NOT NULL)
),
had_null AS (
  SELECT feature, bool_or(nval IS NULL AND sval IS NULL) AS had_null FROM fit_long GROUP BY feature
)
SELECT r.REQUEST_ID, r.feature,
       CAST(CASE WHEN r.nval IS NULL AND r.sval IS NULL THEN (CASE WHEN h.had_null THEN NULL ELSE -1 END)
                 ELSE coalesce(v.code, -1) END AS INTEGER) AS code
FROM req_long r
JOIN had_null h ON h.feature = r.feature
LEFT JOIN vocab v ON v.feature = r.feature AND v.nval IS NOT DISTINCT FROM r.nval AND v.sval IS NOT DISTINCT FROM r.sval
