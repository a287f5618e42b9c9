SELECT 'dim_date' AS table_name, 'date_key' AS rule, CAST((SELECT count(*) FROM dim_date WHERE date_key IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT date_key FROM dim_date WHERE date_key IS NOT NULL)) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_date' AS table_name, 'full_date' AS rule, CAST((SELECT count(*) FROM dim_date WHERE full_date IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT full_date FROM dim_date WHERE full_date IS NOT NULL)) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_patient' AS table_name, 'patient_key' AS rule, CAST((SELECT count(*) FROM dim_patient WHERE patient_key IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT patient_key FROM dim_patient WHERE patient_key IS NOT NULL)) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_patient' AS table_name, 'patient_id' AS rule, CAST((SELECT count(*) FROM dim_patient WHERE patient_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT patient_id FROM dim_patient WHERE patient_id IS NOT NULL)) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_specialty' AS table_name, 'specialty_key' AS rule, CAST((SELECT count(*) FROM dim_specialty WHERE specialty_key IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT specialty_key FROM dim_specialty WHERE specialty_key IS NOT NULL)) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_specialty' AS table_name, 'specialty_id' AS rule, CAST((SELECT count(*) FROM dim_specialty WHERE specialty_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT specialty_id FROM dim_specialty WHERE specialty_id IS NOT NULL)) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_specialty' AS table_name, 'specialty_name' AS rule, CAST((SELECT count(*) FROM dim_specialty WHERE specialty_name IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT specialty_name FROM dim_specialty WHERE specialty_name IS NOT NULL)) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_department' AS table_name, 'department_key' AS rule, CAST((SELECT count(*) FROM dim_department WHERE department_key IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT department_key FROM dim_department WHERE department_key IS NOT NULL)) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_department' AS table_name, 'department_id' AS rule, CAST((SELECT count(*) FROM dim_department WHERE department_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT department_id FROM dim_department WHERE department_id IS NOT NULL)) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_provider' AS table_name, 'provider_key' AS rule, CAST((SELECT count(*) FROM dim_provider WHERE provider_key IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT provider_key FROM dim_provider WHERE provider_key IS NOT NULL)) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_encounter_type' AS table_name, 'encounter_type_key' AS rule, CAST((SELECT count(*) FROM dim_encounter_type WHERE encounter_type_key IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT encounter_type_key FROM dim_encounter_type WHERE encounter_type_key IS NOT NULL)) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_encounter_type' AS table_name, 'encounter_type_name' AS rule, CAST((SELECT count(*) FROM dim_encounter_type WHERE encounter_type_name IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT encounter_type_name FROM dim_encounter_type WHERE encounter_type_name IS NOT NULL)) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_diagnosis' AS table_name, 'diagnosis_key' AS rule, CAST((SELECT count(*) FROM dim_diagnosis WHERE diagnosis_key IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT diagnosis_key FROM dim_diagnosis WHERE diagnosis_key IS NOT NULL)) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_diagnosis' AS table_name, 'diagnosis_id' AS rule, CAST((SELECT count(*) FROM dim_diagnosis WHERE diagnosis_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT diagnosis_id FROM dim_diagnosis WHERE diagnosis_id IS NOT NULL)) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_procedure' AS table_name, 'procedure_key' AS rule, CAST((SELECT count(*) FROM dim_procedure WHERE procedure_key IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT procedure_key FROM dim_procedure WHERE procedure_key IS NOT NULL)) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_procedure' AS table_name, 'procedure_id' AS rule, CAST((SELECT count(*) FROM dim_procedure WHERE procedure_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT procedure_id FROM dim_procedure WHERE procedure_id IS NOT NULL)) AS BIGINT) AS violations
UNION ALL
SELECT 'fact_encounter' AS table_name, 'encounter_key' AS rule, CAST((SELECT count(*) FROM fact_encounter WHERE encounter_key IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT encounter_key FROM fact_encounter WHERE encounter_key IS NOT NULL)) AS BIGINT) AS violations
UNION ALL
SELECT 'fact_encounter' AS table_name, 'encounter_id' AS rule, CAST((SELECT count(*) FROM fact_encounter WHERE encounter_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT encounter_id FROM fact_encounter WHERE encounter_id IS NOT NULL)) AS BIGINT) AS violations
UNION ALL
SELECT 'bridge_encounter_diagnosis' AS table_name, 'encounter_key,diagnosis_key' AS rule, CAST((SELECT count(*) FROM bridge_encounter_diagnosis WHERE encounter_key IS NOT NULL AND diagnosis_key IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT encounter_key, diagnosis_key FROM bridge_encounter_diagnosis WHERE encounter_key IS NOT NULL AND diagnosis_key IS NOT NULL)) AS BIGINT) AS violations
UNION ALL
SELECT 'bridge_encounter_procedure' AS table_name, 'encounter_key,procedure_key' AS rule, CAST((SELECT count(*) FROM bridge_encounter_procedure WHERE encounter_key IS NOT NULL AND procedure_key IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT encounter_key, procedure_key FROM bridge_encounter_procedure WHERE encounter_key IS NOT NULL AND procedure_key IS NOT NULL)) AS BIGINT) AS violations
