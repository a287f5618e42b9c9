WITH carriers AS (
  SELECT f.patient_key, f.encounter_id, f.date_key
  FROM fact_encounter f JOIN bridge_encounter_diagnosis USING (encounter_key) JOIN dim_diagnosis d USING (diagnosis_key)
  WHERE d.diagnosis_id = 10700
), starts AS (
  SELECT patient_key, min((date_key, encounter_id)) AS start FROM carriers GROUP BY patient_key
)
SELECT p.patient_id, f.encounter_id,
       CAST(date_diff('day', strptime(CAST(s.start[1] AS VARCHAR), '%Y%m%d'), strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d')) AS INTEGER) AS days_since_start,
       f.encounter_id IN (SELECT encounter_id FROM carriers) AS has_diagnosis,
       t.encounter_type_name, f.total_allowed_amount
FROM fact_encounter f
JOIN starts s ON s.patient_key = f.patient_key AND (f.date_key, f.encounter_id) >= s.start
JOIN dim_patient p ON p.patient_key = f.patient_key
JOIN dim_encounter_type t ON t.encounter_type_key = f.encounter_type_key
