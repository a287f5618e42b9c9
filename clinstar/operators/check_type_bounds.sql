SELECT 'dim_patient' AS table_name, 'first_name' AS rule, CAST(count(*) FILTER (WHERE length(first_name) > 100) AS BIGINT) AS violations FROM dim_patient
UNION ALL
SELECT 'dim_patient' AS table_name, 'last_name' AS rule, CAST(count(*) FILTER (WHERE length(last_name) > 100) AS BIGINT) AS violations FROM dim_patient
UNION ALL
SELECT 'dim_patient' AS table_name, 'gender' AS rule, CAST(count(*) FILTER (WHERE length(gender) > 1) AS BIGINT) AS violations FROM dim_patient
UNION ALL
SELECT 'dim_specialty' AS table_name, 'specialty_name' AS rule, CAST(count(*) FILTER (WHERE length(specialty_name) > 100) AS BIGINT) AS violations FROM dim_specialty
UNION ALL
SELECT 'dim_department' AS table_name, 'department_name' AS rule, CAST(count(*) FILTER (WHERE length(department_name) > 100) AS BIGINT) AS violations FROM dim_department
UNION ALL
SELECT 'dim_provider' AS table_name, 'full_name' AS rule, CAST(count(*) FILTER (WHERE length(full_name) > 150) AS BIGINT) AS violations FROM dim_provider
UNION ALL
SELECT 'dim_encounter_type' AS table_name, 'encounter_type_name' AS rule, CAST(count(*) FILTER (WHERE length(encounter_type_name) > 50) AS BIGINT) AS violations FROM dim_encounter_type
UNION ALL
SELECT 'dim_diagnosis' AS table_name, 'icd10_code' AS rule, CAST(count(*) FILTER (WHERE length(icd10_code) > 10) AS BIGINT) AS violations FROM dim_diagnosis
UNION ALL
SELECT 'dim_diagnosis' AS table_name, 'description' AS rule, CAST(count(*) FILTER (WHERE length(description) > 200) AS BIGINT) AS violations FROM dim_diagnosis
UNION ALL
SELECT 'dim_procedure' AS table_name, 'cpt_code' AS rule, CAST(count(*) FILTER (WHERE length(cpt_code) > 10) AS BIGINT) AS violations FROM dim_procedure
UNION ALL
SELECT 'dim_procedure' AS table_name, 'description' AS rule, CAST(count(*) FILTER (WHERE length(description) > 200) AS BIGINT) AS violations FROM dim_procedure
UNION ALL
SELECT 'dim_date' AS table_name, 'month_name' AS rule, CAST(count(*) FILTER (WHERE length(month_name) > 20) AS BIGINT) AS violations FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'quarter_name' AS rule, CAST(count(*) FILTER (WHERE length(quarter_name) > 10) AS BIGINT) AS violations FROM dim_date
UNION ALL
SELECT 'fact_encounter' AS table_name, 'total_allowed_amount' AS rule, CAST(count(*) FILTER (WHERE abs(total_allowed_amount) >= 10000000000.00) AS BIGINT) AS violations FROM fact_encounter
