SELECT 'specialties' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE specialty_id IS NULL) AS BIGINT) AS null_first FROM specialties
UNION ALL SELECT 'departments', count(*), count(*) FILTER (WHERE department_id IS NULL) FROM departments
UNION ALL SELECT 'diagnosis_codes', count(*), count(*) FILTER (WHERE diagnosis_id IS NULL) FROM diagnosis_codes
UNION ALL SELECT 'procedure_codes', count(*), count(*) FILTER (WHERE procedure_id IS NULL) FROM procedure_codes
UNION ALL SELECT 'patients', count(*), count(*) FILTER (WHERE patient_id IS NULL) FROM patients
UNION ALL SELECT 'providers', count(*), count(*) FILTER (WHERE provider_id IS NULL) FROM providers
UNION ALL SELECT 'encounters', count(*), count(*) FILTER (WHERE encounter_id IS NULL) FROM encounters
UNION ALL SELECT 'encounter_diagnoses', count(*), count(*) FILTER (WHERE encounter_id IS NULL) FROM encounter_diagnoses
UNION ALL SELECT 'encounter_procedures', count(*), count(*) FILTER (WHERE encounter_id IS NULL) FROM encounter_procedures
UNION ALL SELECT 'billing', count(*), count(*) FILTER (WHERE bill_id IS NULL) FROM billing
UNION ALL SELECT 'provider_snapshots', count(*), count(*) FILTER (WHERE provider_id IS NULL) FROM provider_snapshots
UNION ALL SELECT 'encounter_changes', count(*), count(*) FILTER (WHERE change_seq IS NULL) FROM encounter_changes
