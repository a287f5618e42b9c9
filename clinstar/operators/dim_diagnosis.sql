SELECT CAST(row_number() OVER (ORDER BY diagnosis_id, icd10_code, description) AS BIGINT) AS diagnosis_key,
       diagnosis_id, icd10_code, description
FROM (SELECT DISTINCT diagnosis_id, icd10_code, icd10_description AS description FROM diagnosis_codes)
