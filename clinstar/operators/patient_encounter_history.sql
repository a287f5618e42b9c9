SELECT f.encounter_id, d.full_date, t.encounter_type_name, p.full_name,
       f.total_allowed_amount, f.diagnosis_count, f.procedure_count
FROM fact_encounter f
JOIN dim_patient pa ON pa.patient_key = f.patient_key AND pa.patient_id = 990000000001
LEFT JOIN dim_date d ON d.date_key = f.date_key
LEFT JOIN dim_encounter_type t ON t.encounter_type_key = f.encounter_type_key
LEFT JOIN dim_provider p ON p.provider_key = f.provider_key
