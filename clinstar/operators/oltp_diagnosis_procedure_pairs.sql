SELECT d.icd10_code, p.cpt_code, CAST(count(*) AS BIGINT) AS frequency
FROM encounter_diagnoses ed
JOIN encounter_procedures ep ON ep.encounter_id = ed.encounter_id
JOIN diagnosis_codes d ON d.diagnosis_id = ed.diagnosis_id
JOIN procedure_codes p ON p.procedure_id = ep.procedure_id
GROUP BY d.icd10_code, p.cpt_code
ORDER BY frequency DESC
