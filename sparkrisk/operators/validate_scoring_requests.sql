-- Retries, unparseable flags and unseen categories per scoring request.
WITH r AS (
  SELECT REQUEST_ID, count(*) AS n_copies,
         bool_or(coalesce(FLAG_WORK_PHONE NOT IN ('Y', 'y', '1', 'N', '0'), true)
              OR coalesce(FLAG_PHONE NOT IN ('Y', 'y', '1', 'N', '0'), true)
              OR coalesce(FLAG_EMAIL NOT IN ('Y', 'y', '1', 'N', '0'), true)) AS bad_flag,
         bool_or(CODE_GENDER IS NULL OR CODE_GENDER NOT IN (SELECT CODE_GENDER FROM application_record WHERE CODE_GENDER IS NOT NULL)
              OR FLAG_OWN_CAR IS NULL OR FLAG_OWN_CAR NOT IN (SELECT FLAG_OWN_CAR FROM application_record WHERE FLAG_OWN_CAR IS NOT NULL)
              OR FLAG_OWN_REALTY IS NULL OR FLAG_OWN_REALTY NOT IN (SELECT FLAG_OWN_REALTY FROM application_record WHERE FLAG_OWN_REALTY IS NOT NULL)
              OR NAME_INCOME_TYPE IS NULL OR NAME_INCOME_TYPE NOT IN (SELECT NAME_INCOME_TYPE FROM application_record WHERE NAME_INCOME_TYPE IS NOT NULL)
              OR NAME_EDUCATION_TYPE IS NULL OR NAME_EDUCATION_TYPE NOT IN (SELECT NAME_EDUCATION_TYPE FROM application_record WHERE NAME_EDUCATION_TYPE IS NOT NULL)
              OR NAME_FAMILY_STATUS IS NULL OR NAME_FAMILY_STATUS NOT IN (SELECT NAME_FAMILY_STATUS FROM application_record WHERE NAME_FAMILY_STATUS IS NOT NULL)
              OR NAME_HOUSING_TYPE IS NULL OR NAME_HOUSING_TYPE NOT IN (SELECT NAME_HOUSING_TYPE FROM application_record WHERE NAME_HOUSING_TYPE IS NOT NULL)
         ) AS unseen_category
  FROM scoring_requests WHERE REQUEST_ID IS NOT NULL GROUP BY REQUEST_ID
)
SELECT REQUEST_ID, n_copies, bad_flag, unseen_category, NOT bad_flag AND NOT unseen_category AS valid FROM r
