SELECT f.encounter_key, f.encounter_id, f.patient_key, f.provider_key, f.encounter_type_key, f.date_key,
       CAST(coalesce(b.billed, 0) * greatest(coalesce(dx.n, 0), 1) * greatest(coalesce(px.n, 0), 1)
            AS DECIMAL(22,2)) AS total_allowed_amount,
       f.diagnosis_count, f.procedure_count
FROM fact_encounter f
LEFT JOIN (SELECT encounter_id, sum(allowed_amount) AS billed FROM billing GROUP BY encounter_id) b
  ON b.encounter_id = f.encounter_id
LEFT JOIN (SELECT encounter_id, count(*) AS n FROM encounter_diagnoses GROUP BY encounter_id) dx
  ON dx.encounter_id = f.encounter_id
LEFT JOIN (SELECT encounter_id, count(*) AS n FROM encounter_procedures GROUP BY encounter_id) px
  ON px.encounter_id = f.encounter_id
