SELECT (SELECT CAST(count(*) AS BIGINT) FROM fact_encounter) AS fact_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM bridge_encounter_diagnosis) AS diagnosis_bridge_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM bridge_encounter_procedure) AS procedure_bridge_rows
