-- Quartiles, fences, whiskers and outlier count per numeric feature.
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
long AS (
  SELECT ID, 'CNT_CHILDREN' AS feature, CAST(CNT_CHILDREN AS DOUBLE) AS value FROM fit WHERE CNT_CHILDREN IS NOT NULL
  UNION ALL SELECT ID, 'AMT_INCOME_TOTAL' AS feature, CAST(AMT_INCOME_TOTAL AS DOUBLE) AS value FROM fit WHERE AMT_INCOME_TOTAL IS NOT NULL
  UNION ALL SELECT ID, 'CNT_FAM_MEMBERS' AS feature, CAST(CNT_FAM_MEMBERS AS DOUBLE) AS value FROM fit WHERE CNT_FAM_MEMBERS IS NOT NULL
  UNION ALL SELECT ID, 'AGE' AS feature, CAST(AGE AS DOUBLE) AS value FROM fit WHERE AGE IS NOT NULL
  UNION ALL SELECT ID, 'DAYS_EMPLOYED' AS feature, CAST(DAYS_EMPLOYED AS DOUBLE) AS value FROM fit WHERE DAYS_EMPLOYED IS NOT NULL
),
q AS (
  SELECT feature, count(*) AS n_values,
         quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM long GROUP BY feature
),
fences AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.feature, f.n_values, f.q1, f.median, f.q3, f.lower_fence, f.upper_fence,
       min(CASE WHEN l.value BETWEEN f.lower_fence AND f.upper_fence THEN l.value END) AS lower_whisker,
       max(CASE WHEN l.value BETWEEN f.lower_fence AND f.upper_fence THEN l.value END) AS upper_whisker,
       CAST(sum(CASE WHEN l.value BETWEEN f.lower_fence AND f.upper_fence THEN 0 ELSE 1 END) AS BIGINT) AS n_outliers
FROM fences f JOIN long l ON l.feature = f.feature
GROUP BY ALL
