SELECT encounter_id, len(rules) = 0 AS accepted, rules AS broken_rules FROM (
  SELECT e.encounter_id,
         list_filter([
           CASE WHEN v.n > 1 THEN 'repeated_id' END,
           CASE WHEN e.patient_id IS NULL THEN 'null_patient' END,
           CASE WHEN e.patient_id IS NOT NULL AND e.patient_id NOT IN (SELECT patient_id FROM patients) THEN 'unknown_patient' END,
           CASE WHEN e.provider_id IS NULL THEN 'null_provider' END,
           CASE WHEN e.provider_id IS NOT NULL AND e.provider_id NOT IN (SELECT provider_id FROM dim_provider) THEN 'unknown_provider' END,
           CASE WHEN e.encounter_type IS NULL THEN 'null_type' END,
           CASE WHEN CAST(e.encounter_date AS DATE) < DATE '2010-01-01' OR CAST(e.encounter_date AS DATE) > DATE '2030-12-31'
                THEN 'date_outside_calendar' END
         ], lambda x: x IS NOT NULL) AS rules
  FROM (SELECT DISTINCT * FROM encounters) e
  JOIN (SELECT encounter_id, count(*) AS n FROM (SELECT DISTINCT * FROM encounters) GROUP BY encounter_id) v
    USING (encounter_id)
)
