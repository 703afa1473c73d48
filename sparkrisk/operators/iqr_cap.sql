-- Features clipped to their 1.5 IQR fences.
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
SELECT ID,
       CASE WHEN CAST(CNT_CHILDREN AS DOUBLE) < (SELECT lower_fence FROM fences WHERE feature = 'CNT_CHILDREN') THEN (SELECT lower_fence FROM fences WHERE feature = 'CNT_CHILDREN') WHEN CAST(CNT_CHILDREN AS DOUBLE) > (SELECT upper_fence FROM fences WHERE feature = 'CNT_CHILDREN') THEN (SELECT upper_fence FROM fences WHERE feature = 'CNT_CHILDREN') ELSE CAST(CNT_CHILDREN AS DOUBLE) END AS CNT_CHILDREN,
       CASE WHEN CAST(AMT_INCOME_TOTAL AS DOUBLE) < (SELECT lower_fence FROM fences WHERE feature = 'AMT_INCOME_TOTAL') THEN (SELECT lower_fence FROM fences WHERE feature = 'AMT_INCOME_TOTAL') WHEN CAST(AMT_INCOME_TOTAL AS DOUBLE) > (SELECT upper_fence FROM fences WHERE feature = 'AMT_INCOME_TOTAL') THEN (SELECT upper_fence FROM fences WHERE feature = 'AMT_INCOME_TOTAL') ELSE CAST(AMT_INCOME_TOTAL AS DOUBLE) END AS AMT_INCOME_TOTAL,
       CASE WHEN CAST(CNT_FAM_MEMBERS AS DOUBLE) < (SELECT lower_fence FROM fences WHERE feature = 'CNT_FAM_MEMBERS') THEN (SELECT lower_fence FROM fences WHERE feature = 'CNT_FAM_MEMBERS') WHEN CAST(CNT_FAM_MEMBERS AS DOUBLE) > (SELECT upper_fence FROM fences WHERE feature = 'CNT_FAM_MEMBERS') THEN (SELECT upper_fence FROM fences WHERE feature = 'CNT_FAM_MEMBERS') ELSE CAST(CNT_FAM_MEMBERS AS DOUBLE) END AS CNT_FAM_MEMBERS,
       CASE WHEN CAST(AGE AS DOUBLE) < (SELECT lower_fence FROM fences WHERE feature = 'AGE') THEN (SELECT lower_fence FROM fences WHERE feature = 'AGE') WHEN CAST(AGE AS DOUBLE) > (SELECT upper_fence FROM fences WHERE feature = 'AGE') THEN (SELECT upper_fence FROM fences WHERE feature = 'AGE') ELSE CAST(AGE AS DOUBLE) END AS AGE,
       CASE WHEN CAST(DAYS_EMPLOYED AS DOUBLE) < (SELECT lower_fence FROM fences WHERE feature = 'DAYS_EMPLOYED') THEN (SELECT lower_fence FROM fences WHERE feature = 'DAYS_EMPLOYED') WHEN CAST(DAYS_EMPLOYED AS DOUBLE) > (SELECT upper_fence FROM fences WHERE feature = 'DAYS_EMPLOYED') THEN (SELECT upper_fence FROM fences WHERE feature = 'DAYS_EMPLOYED') ELSE CAST(DAYS_EMPLOYED AS DOUBLE) END AS DAYS_EMPLOYED
FROM fit
