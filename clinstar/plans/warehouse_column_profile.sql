SELECT 'dim_date' AS table_name, 1 AS position, 'date_key' AS column_name, 'int' AS data_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(date_key) AS BIGINT) AS null_count FROM dim_date
UNION ALL SELECT 'dim_date', 2, 'full_date', 'date', count(*), count(*) - count(full_date) FROM dim_date
UNION ALL SELECT 'dim_date', 3, 'day', 'int', count(*), count(*) - count(day) FROM dim_date
UNION ALL SELECT 'dim_date', 4, 'month', 'int', count(*), count(*) - count(month) FROM dim_date
UNION ALL SELECT 'dim_date', 5, 'year', 'int', count(*), count(*) - count(year) FROM dim_date
UNION ALL SELECT 'dim_date', 6, 'quarter', 'int', count(*), count(*) - count(quarter) FROM dim_date
UNION ALL SELECT 'dim_date', 7, 'week_of_year', 'int', count(*), count(*) - count(week_of_year) FROM dim_date
UNION ALL SELECT 'dim_date', 8, 'day_of_week', 'int', count(*), count(*) - count(day_of_week) FROM dim_date
UNION ALL SELECT 'dim_date', 9, 'is_weekend', 'boolean', count(*), count(*) - count(is_weekend) FROM dim_date
UNION ALL SELECT 'dim_date', 10, 'month_name', 'string', count(*), count(*) - count(month_name) FROM dim_date
UNION ALL SELECT 'dim_date', 11, 'quarter_name', 'string', count(*), count(*) - count(quarter_name) FROM dim_date
UNION ALL SELECT 'dim_patient', 1, 'patient_key', 'bigint', count(*), count(*) - count(patient_key) FROM dim_patient
UNION ALL SELECT 'dim_patient', 2, 'patient_id', 'bigint', count(*), count(*) - count(patient_id) FROM dim_patient
UNION ALL SELECT 'dim_patient', 3, 'first_name', 'string', count(*), count(*) - count(first_name) FROM dim_patient
UNION ALL SELECT 'dim_patient', 4, 'last_name', 'string', count(*), count(*) - count(last_name) FROM dim_patient
UNION ALL SELECT 'dim_patient', 5, 'gender', 'string', count(*), count(*) - count(gender) FROM dim_patient
UNION ALL SELECT 'dim_patient', 6, 'age_group', 'string', count(*), count(*) - count(age_group) FROM dim_patient
UNION ALL SELECT 'dim_specialty', 1, 'specialty_key', 'bigint', count(*), count(*) - count(specialty_key) FROM dim_specialty
UNION ALL SELECT 'dim_specialty', 2, 'specialty_id', 'bigint', count(*), count(*) - count(specialty_id) FROM dim_specialty
UNION ALL SELECT 'dim_specialty', 3, 'specialty_name', 'string', count(*), count(*) - count(specialty_name) FROM dim_specialty
UNION ALL SELECT 'dim_department', 1, 'department_key', 'bigint', count(*), count(*) - count(department_key) FROM dim_department
UNION ALL SELECT 'dim_department', 2, 'department_id', 'bigint', count(*), count(*) - count(department_id) FROM dim_department
UNION ALL SELECT 'dim_department', 3, 'department_name', 'string', count(*), count(*) - count(department_name) FROM dim_department
UNION ALL SELECT 'dim_provider', 1, 'provider_key', 'bigint', count(*), count(*) - count(provider_key) FROM dim_provider
UNION ALL SELECT 'dim_provider', 2, 'provider_id', 'bigint', count(*), count(*) - count(provider_id) FROM dim_provider
UNION ALL SELECT 'dim_provider', 3, 'full_name', 'string', count(*), count(*) - count(full_name) FROM dim_provider
UNION ALL SELECT 'dim_provider', 4, 'specialty_key', 'bigint', count(*), count(*) - count(specialty_key) FROM dim_provider
UNION ALL SELECT 'dim_provider', 5, 'department_key', 'bigint', count(*), count(*) - count(department_key) FROM dim_provider
UNION ALL SELECT 'dim_provider', 6, 'effective_date', 'date', count(*), count(*) - count(effective_date) FROM dim_provider
UNION ALL SELECT 'dim_provider', 7, 'end_date', 'date', count(*), count(*) - count(end_date) FROM dim_provider
UNION ALL SELECT 'dim_provider', 8, 'is_current', 'boolean', count(*), count(*) - count(is_current) FROM dim_provider
UNION ALL SELECT 'dim_encounter_type', 1, 'encounter_type_key', 'bigint', count(*), count(*) - count(encounter_type_key) FROM dim_encounter_type
UNION ALL SELECT 'dim_encounter_type', 2, 'encounter_type_name', 'string', count(*), count(*) - count(encounter_type_name) FROM dim_encounter_type
UNION ALL SELECT 'dim_diagnosis', 1, 'diagnosis_key', 'bigint', count(*), count(*) - count(diagnosis_key) FROM dim_diagnosis
UNION ALL SELECT 'dim_diagnosis', 2, 'diagnosis_id', 'bigint', count(*), count(*) - count(diagnosis_id) FROM dim_diagnosis
UNION ALL SELECT 'dim_diagnosis', 3, 'icd10_code', 'string', count(*), count(*) - count(icd10_code) FROM dim_diagnosis
UNION ALL SELECT 'dim_diagnosis', 4, 'description', 'string', count(*), count(*) - count(description) FROM dim_diagnosis
UNION ALL SELECT 'dim_procedure', 1, 'procedure_key', 'bigint', count(*), count(*) - count(procedure_key) FROM dim_procedure
UNION ALL SELECT 'dim_procedure', 2, 'procedure_id', 'bigint', count(*), count(*) - count(procedure_id) FROM dim_procedure
UNION ALL SELECT 'dim_procedure', 3, 'cpt_code', 'string', count(*), count(*) - count(cpt_code) FROM dim_procedure
UNION ALL SELECT 'dim_procedure', 4, 'description', 'string', count(*), count(*) - count(description) FROM dim_procedure
UNION ALL SELECT 'fact_encounter', 1, 'encounter_key', 'bigint', count(*), count(*) - count(encounter_key) FROM fact_encounter
UNION ALL SELECT 'fact_encounter', 2, 'encounter_id', 'bigint', count(*), count(*) - count(encounter_id) FROM fact_encounter
UNION ALL SELECT 'fact_encounter', 3, 'patient_key', 'bigint', count(*), count(*) - count(patient_key) FROM fact_encounter
UNION ALL SELECT 'fact_encounter', 4, 'provider_key', 'bigint', count(*), count(*) - count(provider_key) FROM fact_encounter
UNION ALL SELECT 'fact_encounter', 5, 'encounter_type_key', 'bigint', count(*), count(*) - count(encounter_type_key) FROM fact_encounter
UNION ALL SELECT 'fact_encounter', 6, 'date_key', 'int', count(*), count(*) - count(date_key) FROM fact_encounter
UNION ALL SELECT 'fact_encounter', 7, 'total_allowed_amount', 'decimal(12,2)', count(*), count(*) - count(total_allowed_amount) FROM fact_encounter
UNION ALL SELECT 'fact_encounter', 8, 'diagnosis_count', 'int', count(*), count(*) - count(diagnosis_count) FROM fact_encounter
UNION ALL SELECT 'fact_encounter', 9, 'procedure_count', 'int', count(*), count(*) - count(procedure_count) FROM fact_encounter
UNION ALL SELECT 'bridge_encounter_diagnosis', 1, 'encounter_key', 'bigint', count(*), count(*) - count(encounter_key) FROM bridge_encounter_diagnosis
UNION ALL SELECT 'bridge_encounter_diagnosis', 2, 'diagnosis_key', 'bigint', count(*), count(*) - count(diagnosis_key) FROM bridge_encounter_diagnosis
UNION ALL SELECT 'bridge_encounter_procedure', 1, 'encounter_key', 'bigint', count(*), count(*) - count(encounter_key) FROM bridge_encounter_procedure
UNION ALL SELECT 'bridge_encounter_procedure', 2, 'procedure_key', 'bigint', count(*), count(*) - count(procedure_key) FROM bridge_encounter_procedure
