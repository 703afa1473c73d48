-- Nulls, the employment sentinel and counts above caps per application column.
SELECT 'ID' AS column_name, count(*) AS n_rows, count(*) - count(ID) AS n_null, CAST(0 AS BIGINT) AS n_sentinel, CAST(0 AS BIGINT) AS n_over_cap FROM application_record
UNION ALL SELECT 'CODE_GENDER' AS column_name, count(*) AS n_rows, count(*) - count(CODE_GENDER) AS n_null, CAST(0 AS BIGINT) AS n_sentinel, CAST(0 AS BIGINT) AS n_over_cap FROM application_record
UNION ALL SELECT 'FLAG_OWN_CAR' AS column_name, count(*) AS n_rows, count(*) - count(FLAG_OWN_CAR) AS n_null, CAST(0 AS BIGINT) AS n_sentinel, CAST(0 AS BIGINT) AS n_over_cap FROM application_record
UNION ALL SELECT 'FLAG_OWN_REALTY' AS column_name, count(*) AS n_rows, count(*) - count(FLAG_OWN_REALTY) AS n_null, CAST(0 AS BIGINT) AS n_sentinel, CAST(0 AS BIGINT) AS n_over_cap FROM application_record
UNION ALL SELECT 'CNT_CHILDREN' AS column_name, count(*) AS n_rows, count(*) - count(CNT_CHILDREN) AS n_null, CAST(0 AS BIGINT) AS n_sentinel, CAST(sum(CASE WHEN CNT_CHILDREN > 5 THEN 1 ELSE 0 END) AS BIGINT) AS n_over_cap FROM application_record
UNION ALL SELECT 'AMT_INCOME_TOTAL' AS column_name, count(*) AS n_rows, count(*) - count(AMT_INCOME_TOTAL) AS n_null, CAST(0 AS BIGINT) AS n_sentinel, CAST(0 AS BIGINT) AS n_over_cap FROM application_record
UNION ALL SELECT 'NAME_INCOME_TYPE' AS column_name, count(*) AS n_rows, count(*) - count(NAME_INCOME_TYPE) AS n_null, CAST(0 AS BIGINT) AS n_sentinel, CAST(0 AS BIGINT) AS n_over_cap FROM application_record
UNION ALL SELECT 'NAME_EDUCATION_TYPE' AS column_name, count(*) AS n_rows, count(*) - count(NAME_EDUCATION_TYPE) AS n_null, CAST(0 AS BIGINT) AS n_sentinel, CAST(0 AS BIGINT) AS n_over_cap FROM application_record
UNION ALL SELECT 'NAME_FAMILY_STATUS' AS column_name, count(*) AS n_rows, count(*) - count(NAME_FAMILY_STATUS) AS n_null, CAST(0 AS BIGINT) AS n_sentinel, CAST(0 AS BIGINT) AS n_over_cap FROM application_record
UNION ALL SELECT 'NAME_HOUSING_TYPE' AS column_name, count(*) AS n_rows, count(*) - count(NAME_HOUSING_TYPE) AS n_null, CAST(0 AS BIGINT) AS n_sentinel, CAST(0 AS BIGINT) AS n_over_cap FROM application_record
UNION ALL SELECT 'DAYS_BIRTH' AS column_name, count(*) AS n_rows, count(*) - count(DAYS_BIRTH) AS n_null, CAST(0 AS BIGINT) AS n_sentinel, CAST(0 AS BIGINT) AS n_over_cap FROM application_record
UNION ALL SELECT 'DAYS_EMPLOYED' AS column_name, count(*) AS n_rows, count(*) - count(DAYS_EMPLOYED) AS n_null, CAST(sum(CASE WHEN DAYS_EMPLOYED > 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_sentinel, CAST(0 AS BIGINT) AS n_over_cap FROM application_record
UNION ALL SELECT 'FLAG_MOBIL' AS column_name, count(*) AS n_rows, count(*) - count(FLAG_MOBIL) AS n_null, CAST(0 AS BIGINT) AS n_sentinel, CAST(0 AS BIGINT) AS n_over_cap FROM application_record
UNION ALL SELECT 'FLAG_WORK_PHONE' AS column_name, count(*) AS n_rows, count(*) - count(FLAG_WORK_PHONE) AS n_null, CAST(0 AS BIGINT) AS n_sentinel, CAST(0 AS BIGINT) AS n_over_cap FROM application_record
UNION ALL SELECT 'FLAG_PHONE' AS column_name, count(*) AS n_rows, count(*) - count(FLAG_PHONE) AS n_null, CAST(0 AS BIGINT) AS n_sentinel, CAST(0 AS BIGINT) AS n_over_cap FROM application_record
UNION ALL SELECT 'FLAG_EMAIL' AS column_name, count(*) AS n_rows, count(*) - count(FLAG_EMAIL) AS n_null, CAST(0 AS BIGINT) AS n_sentinel, CAST(0 AS BIGINT) AS n_over_cap FROM application_record
UNION ALL SELECT 'OCCUPATION_TYPE' AS column_name, count(*) AS n_rows, count(*) - count(OCCUPATION_TYPE) AS n_null, CAST(0 AS BIGINT) AS n_sentinel, CAST(0 AS BIGINT) AS n_over_cap FROM application_record
UNION ALL SELECT 'CNT_FAM_MEMBERS' AS column_name, count(*) AS n_rows, count(*) - count(CNT_FAM_MEMBERS) AS n_null, CAST(0 AS BIGINT) AS n_sentinel, CAST(sum(CASE WHEN CNT_FAM_MEMBERS > 6 THEN 1 ELSE 0 END) AS BIGINT) AS n_over_cap FROM application_record
