SELECT CAST(row_number() OVER (ORDER BY e.encounter_id) AS BIGINT) AS encounter_key,
       e.encounter_id, pa.patient_key, pr.provider_key, t.encounter_type_key,
       CAST(strftime(e.encounter_date, '%Y%m%d') AS INTEGER) AS date_key,
       CAST(coalesce(b.billed, 0) AS DECIMAL(12,2)) AS total_allowed_amount,
       CAST(coalesce(dx.n, 0) AS INTEGER) AS diagnosis_count,
       CAST(coalesce(px.n, 0) AS INTEGER) AS procedure_count
FROM (SELECT DISTINCT * FROM encounters) e
JOIN dim_patient pa ON pa.patient_id = e.patient_id
JOIN dim_provider pr ON pr.provider_id = e.provider_id AND pr.is_current
JOIN dim_encounter_type t ON t.encounter_type_name = e.encounter_type
LEFT JOIN (SELECT encounter_id, sum(allowed_amount) AS billed FROM billing GROUP BY encounter_id) b
  ON b.encounter_id = e.encounter_id
LEFT JOIN (SELECT encounter_id, count(DISTINCT diagnosis_id) AS n FROM encounter_diagnoses GROUP BY encounter_id) dx
  ON dx.encounter_id = e.encounter_id
LEFT JOIN (SELECT encounter_id, count(DISTINCT procedure_id) AS n FROM encounter_procedures GROUP BY encounter_id) px
  ON px.encounter_id = e.encounter_id
