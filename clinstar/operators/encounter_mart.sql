SELECT f.encounter_id, d.full_date, t.encounter_type_name, p.patient_id, p.gender, p.age_group,
       v.provider_id, v.full_name, s.specialty_name, o.department_name, f.total_allowed_amount,
       list_sort(coalesce((SELECT list(DISTINCT icd10_code) FROM bridge_encounter_diagnosis b JOIN dim_diagnosis USING (diagnosis_key)
                           WHERE b.encounter_key = f.encounter_key), [])) AS icd10_codes,
       list_sort(coalesce((SELECT list(DISTINCT cpt_code) FROM bridge_encounter_procedure b JOIN dim_procedure USING (procedure_key)
                           WHERE b.encounter_key = f.encounter_key), [])) AS cpt_codes
FROM fact_encounter f
LEFT JOIN dim_date d USING (date_key)
LEFT JOIN dim_encounter_type t USING (encounter_type_key)
LEFT JOIN dim_patient p USING (patient_key)
LEFT JOIN dim_provider v USING (provider_key)
LEFT JOIN dim_specialty s USING (specialty_key)
LEFT JOIN dim_department o USING (department_key)
