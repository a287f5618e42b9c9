SELECT DISTINCT f.encounter_key, d.procedure_key
FROM encounter_procedures l
JOIN fact_encounter f ON f.encounter_id = l.encounter_id
JOIN dim_procedure d ON d.procedure_id = l.procedure_id
