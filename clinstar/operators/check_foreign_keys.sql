SELECT 'dim_provider' AS table_name, 'specialty_key' AS rule, CAST(count(*) AS BIGINT) AS violations FROM dim_provider x WHERE x.specialty_key IS NOT NULL AND x.specialty_key NOT IN (SELECT specialty_key FROM dim_specialty WHERE specialty_key IS NOT NULL)
UNION ALL
SELECT 'dim_provider' AS table_name, 'department_key' AS rule, CAST(count(*) AS BIGINT) AS violations FROM dim_provider x WHERE x.department_key IS NOT NULL AND x.department_key NOT IN (SELECT department_key FROM dim_department WHERE department_key IS NOT NULL)
UNION ALL
SELECT 'fact_encounter' AS table_name, 'patient_key' AS rule, CAST(count(*) AS BIGINT) AS violations FROM fact_encounter x WHERE x.patient_key IS NOT NULL AND x.patient_key NOT IN (SELECT patient_key FROM dim_patient WHERE patient_key IS NOT NULL)
UNION ALL
SELECT 'fact_encounter' AS table_name, 'provider_key' AS rule, CAST(count(*) AS BIGINT) AS violations FROM fact_encounter x WHERE x.provider_key IS NOT NULL AND x.provider_key NOT IN (SELECT provider_key FROM dim_provider WHERE provider_key IS NOT NULL)
UNION ALL
SELECT 'fact_encounter' AS table_name, 'encounter_type_key' AS rule, CAST(count(*) AS BIGINT) AS violations FROM fact_encounter x WHERE x.encounter_type_key IS NOT NULL AND x.encounter_type_key NOT IN (SELECT encounter_type_key FROM dim_encounter_type WHERE encounter_type_key IS NOT NULL)
UNION ALL
SELECT 'fact_encounter' AS table_name, 'date_key' AS rule, CAST(count(*) AS BIGINT) AS violations FROM fact_encounter x WHERE x.date_key IS NOT NULL AND x.date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)
UNION ALL
SELECT 'bridge_encounter_diagnosis' AS table_name, 'encounter_key' AS rule, CAST(count(*) AS BIGINT) AS violations FROM bridge_encounter_diagnosis x WHERE x.encounter_key IS NOT NULL AND x.encounter_key NOT IN (SELECT encounter_key FROM fact_encounter WHERE encounter_key IS NOT NULL)
UNION ALL
SELECT 'bridge_encounter_diagnosis' AS table_name, 'diagnosis_key' AS rule, CAST(count(*) AS BIGINT) AS violations FROM bridge_encounter_diagnosis x WHERE x.diagnosis_key IS NOT NULL AND x.diagnosis_key NOT IN (SELECT diagnosis_key FROM dim_diagnosis WHERE diagnosis_key IS NOT NULL)
UNION ALL
SELECT 'bridge_encounter_procedure' AS table_name, 'encounter_key' AS rule, CAST(count(*) AS BIGINT) AS violations FROM bridge_encounter_procedure x WHERE x.encounter_key IS NOT NULL AND x.encounter_key NOT IN (SELECT encounter_key FROM fact_encounter WHERE encounter_key IS NOT NULL)
UNION ALL
SELECT 'bridge_encounter_procedure' AS table_name, 'procedure_key' AS rule, CAST(count(*) AS BIGINT) AS violations FROM bridge_encounter_procedure x WHERE x.procedure_key IS NOT NULL AND x.procedure_key NOT IN (SELECT procedure_key FROM dim_procedure WHERE procedure_key IS NOT NULL)
