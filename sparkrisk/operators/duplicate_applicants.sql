-- Applicant IDs on more than one application row.

SELECT ID, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct_rows, count(*) > 1 AS conflicting
FROM (SELECT ID, count(*) AS n FROM application_record
      GROUP BY ID, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, CNT_CHILDREN, AMT_INCOME_TOTAL,
               NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE,
               DAYS_BIRTH, DAYS_EMPLOYED, FLAG_MOBIL, FLAG_WORK_PHONE, FLAG_PHONE, FLAG_EMAIL,
               OCCUPATION_TYPE, CNT_FAM_MEMBERS) x
GROUP BY ID HAVING sum(n) > 1
