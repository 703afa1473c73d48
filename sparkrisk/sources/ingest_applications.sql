-- Application rows that pass validation, unchanged.
SELECT * FROM application_record
WHERE ID IS NOT NULL AND CODE_GENDER IS NOT NULL AND FLAG_OWN_CAR IN ('Y', 'N') AND FLAG_OWN_REALTY IN ('Y', 'N')
  AND NAME_INCOME_TYPE IS NOT NULL AND NAME_EDUCATION_TYPE IS NOT NULL
  AND NAME_FAMILY_STATUS IS NOT NULL AND NAME_HOUSING_TYPE IS NOT NULL
