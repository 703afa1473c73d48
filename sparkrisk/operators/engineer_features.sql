-- Applications with employment cleaned, counts capped, AGE and EXPERIENCE_LEVEL added.
SELECT ID, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY,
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
FROM application_record
