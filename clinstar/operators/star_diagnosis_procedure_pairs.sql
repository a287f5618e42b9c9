SELECT d.icd10_code, p.cpt_code, CAST(count(*) AS BIGINT) AS frequency
FROM bridge_encounter_diagnosis bd
JOIN bridge_encounter_procedure bp ON bp.encounter_key = bd.encounter_key
JOIN dim_diagnosis d ON d.diagnosis_key = bd.diagnosis_key
JOIN dim_procedure p ON p.procedure_key = bp.procedure_key
GROUP BY d.icd10_code, p.cpt_code
ORDER BY frequency DESC
