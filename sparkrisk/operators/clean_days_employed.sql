-- Raw and cleaned employment days (positive -> null).
SELECT ID, DAYS_EMPLOYED AS DAYS_EMPLOYED_RAW, CASE WHEN DAYS_EMPLOYED <= 0 THEN DAYS_EMPLOYED END AS DAYS_EMPLOYED
FROM application_record
