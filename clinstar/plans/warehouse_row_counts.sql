SELECT 'dim_date' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_date
UNION ALL SELECT 'dim_patient', count(*) FROM dim_patient
UNION ALL SELECT 'dim_specialty', count(*) FROM dim_specialty
UNION ALL SELECT 'dim_department', count(*) FROM dim_department
UNION ALL SELECT 'dim_provider', count(*) FROM dim_provider
UNION ALL SELECT 'dim_encounter_type', count(*) FROM dim_encounter_type
UNION ALL SELECT 'dim_diagnosis', count(*) FROM dim_diagnosis
UNION ALL SELECT 'dim_procedure', count(*) FROM dim_procedure
UNION ALL SELECT 'fact_encounter', count(*) FROM fact_encounter
UNION ALL SELECT 'bridge_encounter_diagnosis', count(*) FROM bridge_encounter_diagnosis
UNION ALL SELECT 'bridge_encounter_procedure', count(*) FROM bridge_encounter_procedure
