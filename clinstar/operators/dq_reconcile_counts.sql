SELECT table_name, expected, actual, expected - actual AS difference FROM (
  SELECT 'fact_encounter' AS table_name,
         (SELECT CAST(count(DISTINCT encounter_id) AS BIGINT) FROM encounters) AS expected,
         (SELECT CAST(count(*) AS BIGINT) FROM fact_encounter) AS actual
  UNION ALL
  SELECT 'bridge_encounter_diagnosis',
         (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT encounter_id, diagnosis_id FROM encounter_diagnoses
                                                WHERE encounter_id IS NOT NULL AND diagnosis_id IS NOT NULL)),
         (SELECT CAST(count(*) AS BIGINT) FROM bridge_encounter_diagnosis)
  UNION ALL
  SELECT 'bridge_encounter_procedure',
         (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT encounter_id, procedure_id FROM encounter_procedures
                                                WHERE encounter_id IS NOT NULL AND procedure_id IS NOT NULL)),
         (SELECT CAST(count(*) AS BIGINT) FROM bridge_encounter_procedure)
)
