SELECT 'dim_date' AS table_name, 'date_key' AS rule, CAST(count(*) FILTER (WHERE date_key IS NULL) AS BIGINT) AS violations FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'full_date' AS rule, CAST(count(*) FILTER (WHERE full_date IS NULL) AS BIGINT) AS violations FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'day' AS rule, CAST(count(*) FILTER (WHERE day IS NULL) AS BIGINT) AS violations FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'month' AS rule, CAST(count(*) FILTER (WHERE month IS NULL) AS BIGINT) AS violations FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'year' AS rule, CAST(count(*) FILTER (WHERE year IS NULL) AS BIGINT) AS violations FROM dim_date
UNION ALL
SELECT 'dim_patient' AS table_name, 'patient_key' AS rule, CAST(count(*) FILTER (WHERE patient_key IS NULL) AS BIGINT) AS violations FROM dim_patient
UNION ALL
SELECT 'dim_patient' AS table_name, 'patient_id' AS rule, CAST(count(*) FILTER (WHERE patient_id IS NULL) AS BIGINT) AS violations FROM dim_patient
UNION ALL
SELECT 'dim_specialty' AS table_name, 'specialty_key' AS rule, CAST(count(*) FILTER (WHERE specialty_key IS NULL) AS BIGINT) AS violations FROM dim_specialty
UNION ALL
SELECT 'dim_specialty' AS table_name, 'specialty_id' AS rule, CAST(count(*) FILTER (WHERE specialty_id IS NULL) AS BIGINT) AS violations FROM dim_specialty
UNION ALL
SELECT 'dim_specialty' AS table_name, 'specialty_name' AS rule, CAST(count(*) FILTER (WHERE specialty_name IS NULL) AS BIGINT) AS violations FROM dim_specialty
UNION ALL
SELECT 'dim_department' AS table_name, 'department_key' AS rule, CAST(count(*) FILTER (WHERE department_key IS NULL) AS BIGINT) AS violations FROM dim_department
UNION ALL
SELECT 'dim_department' AS table_name, 'department_id' AS rule, CAST(count(*) FILTER (WHERE department_id IS NULL) AS BIGINT) AS violations FROM dim_department
UNION ALL
SELECT 'dim_department' AS table_name, 'department_name' AS rule, CAST(count(*) FILTER (WHERE department_name IS NULL) AS BIGINT) AS violations FROM dim_department
UNION ALL
SELECT 'dim_provider' AS table_name, 'provider_key' AS rule, CAST(count(*) FILTER (WHERE provider_key IS NULL) AS BIGINT) AS violations FROM dim_provider
UNION ALL
SELECT 'dim_provider' AS table_name, 'provider_id' AS rule, CAST(count(*) FILTER (WHERE provider_id IS NULL) AS BIGINT) AS violations FROM dim_provider
UNION ALL
SELECT 'dim_provider' AS table_name, 'full_name' AS rule, CAST(count(*) FILTER (WHERE full_name IS NULL) AS BIGINT) AS violations FROM dim_provider
UNION ALL
SELECT 'dim_provider' AS table_name, 'specialty_key' AS rule, CAST(count(*) FILTER (WHERE specialty_key IS NULL) AS BIGINT) AS violations FROM dim_provider
UNION ALL
SELECT 'dim_provider' AS table_name, 'department_key' AS rule, CAST(count(*) FILTER (WHERE department_key IS NULL) AS BIGINT) AS violations FROM dim_provider
UNION ALL
SELECT 'dim_provider' AS table_name, 'effective_date' AS rule, CAST(count(*) FILTER (WHERE effective_date IS NULL) AS BIGINT) AS violations FROM dim_provider
UNION ALL
SELECT 'dim_provider' AS table_name, 'is_current' AS rule, CAST(count(*) FILTER (WHERE is_current IS NULL) AS BIGINT) AS violations FROM dim_provider
UNION ALL
SELECT 'dim_encounter_type' AS table_name, 'encounter_type_key' AS rule, CAST(count(*) FILTER (WHERE encounter_type_key IS NULL) AS BIGINT) AS violations FROM dim_encounter_type
UNION ALL
SELECT 'dim_encounter_type' AS table_name, 'encounter_type_name' AS rule, CAST(count(*) FILTER (WHERE encounter_type_name IS NULL) AS BIGINT) AS violations FROM dim_encounter_type
UNION ALL
SELECT 'dim_diagnosis' AS table_name, 'diagnosis_key' AS rule, CAST(count(*) FILTER (WHERE diagnosis_key IS NULL) AS BIGINT) AS violations FROM dim_diagnosis
UNION ALL
SELECT 'dim_diagnosis' AS table_name, 'diagnosis_id' AS rule, CAST(count(*) FILTER (WHERE diagnosis_id IS NULL) AS BIGINT) AS violations FROM dim_diagnosis
UNION ALL
SELECT 'dim_diagnosis' AS table_name, 'icd10_code' AS rule, CAST(count(*) FILTER (WHERE icd10_code IS NULL) AS BIGINT) AS violations FROM dim_diagnosis
UNION ALL
SELECT 'dim_procedure' AS table_name, 'procedure_key' AS rule, CAST(count(*) FILTER (WHERE procedure_key IS NULL) AS BIGINT) AS violations FROM dim_procedure
UNION ALL
SELECT 'dim_procedure' AS table_name, 'procedure_id' AS rule, CAST(count(*) FILTER (WHERE procedure_id IS NULL) AS BIGINT) AS violations FROM dim_procedure
UNION ALL
SELECT 'dim_procedure' AS table_name, 'cpt_code' AS rule, CAST(count(*) FILTER (WHERE cpt_code IS NULL) AS BIGINT) AS violations FROM dim_procedure
UNION ALL
SELECT 'fact_encounter' AS table_name, 'encounter_key' AS rule, CAST(count(*) FILTER (WHERE encounter_key IS NULL) AS BIGINT) AS violations FROM fact_encounter
UNION ALL
SELECT 'fact_encounter' AS table_name, 'patient_key' AS rule, CAST(count(*) FILTER (WHERE patient_key IS NULL) AS BIGINT) AS violations FROM fact_encounter
UNION ALL
SELECT 'fact_encounter' AS table_name, 'provider_key' AS rule, CAST(count(*) FILTER (WHERE provider_key IS NULL) AS BIGINT) AS violations FROM fact_encounter
UNION ALL
SELECT 'fact_encounter' AS table_name, 'encounter_type_key' AS rule, CAST(count(*) FILTER (WHERE encounter_type_key IS NULL) AS BIGINT) AS violations FROM fact_encounter
UNION ALL
SELECT 'fact_encounter' AS table_name, 'date_key' AS rule, CAST(count(*) FILTER (WHERE date_key IS NULL) AS BIGINT) AS violations FROM fact_encounter
UNION ALL
SELECT 'bridge_encounter_diagnosis' AS table_name, 'encounter_key' AS rule, CAST(count(*) FILTER (WHERE encounter_key IS NULL) AS BIGINT) AS violations FROM bridge_encounter_diagnosis
UNION ALL
SELECT 'bridge_encounter_diagnosis' AS table_name, 'diagnosis_key' AS rule, CAST(count(*) FILTER (WHERE diagnosis_key IS NULL) AS BIGINT) AS violations FROM bridge_encounter_diagnosis
UNION ALL
SELECT 'bridge_encounter_procedure' AS table_name, 'encounter_key' AS rule, CAST(count(*) FILTER (WHERE encounter_key IS NULL) AS BIGINT) AS violations FROM bridge_encounter_procedure
UNION ALL
SELECT 'bridge_encounter_procedure' AS table_name, 'procedure_key' AS rule, CAST(count(*) FILTER (WHERE procedure_key IS NULL) AS BIGINT) AS violations FROM bridge_encounter_procedure
