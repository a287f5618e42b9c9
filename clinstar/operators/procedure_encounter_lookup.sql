SELECT f.encounter_id, f.date_key, f.total_allowed_amount, CAST(count(*) AS BIGINT) AS matches
FROM bridge_encounter_procedure b
JOIN dim_procedure p ON p.procedure_key = b.procedure_key
JOIN fact_encounter f ON f.encounter_key = b.encounter_key
WHERE p.cpt_code = (SELECT cpt_code FROM dim_procedure GROUP BY cpt_code ORDER BY count(*) DESC, cpt_code LIMIT 1)
GROUP BY f.encounter_id, f.date_key, f.total_allowed_amount
