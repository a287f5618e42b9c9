SELECT f.encounter_id, f.date_key, f.total_allowed_amount, f.procedure_count
FROM bridge_encounter_diagnosis b
JOIN dim_diagnosis d ON d.diagnosis_key = b.diagnosis_key AND d.diagnosis_id = 10007
JOIN fact_encounter f ON f.encounter_key = b.encounter_key
