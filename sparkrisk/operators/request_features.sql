-- Model inputs of scoring requests, one row per request.
SELECT REQUEST_ID, timezone('UTC', REQUESTED_AT) AS REQUESTED_AT, ID, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY,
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
