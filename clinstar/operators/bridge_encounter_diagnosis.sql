SELECT DISTINCT f.encounter_key, d.diagnosis_key
FROM encounter_diagnoses l
JOIN fact_encounter f ON f.encounter_id = l.encounter_id
JOIN dim_diagnosis d ON d.diagnosis_id = l.diagnosis_id
