WITH named AS (
  SELECT patient_id, min(patient_id) OVER (PARTITION BY lower(trim(first_name, E' \t\n\r')), lower(trim(last_name, E' \t\n\r')), date_of_birth) AS person_id
  FROM patients
  WHERE trim(first_name, E' \t\n\r') <> '' AND trim(last_name, E' \t\n\r') <> '' AND date_of_birth IS NOT NULL
), persons AS (
  SELECT p.patient_id, coalesce(n.person_id, p.patient_id) AS person_id FROM patients p LEFT JOIN named n USING (patient_id)
), person_keys AS (
  SELECT person_id, row_number() OVER (ORDER BY person_id) AS person_key FROM (SELECT DISTINCT person_id FROM persons)
)
SELECT f.encounter_key, f.encounter_id, k.person_key AS patient_key, f.provider_key, f.encounter_type_key,
       f.date_key, f.total_allowed_amount, f.diagnosis_count, f.procedure_count
FROM fact_encounter f
JOIN dim_patient d USING (patient_key)
JOIN persons USING (patient_id)
JOIN person_keys k USING (person_id)
