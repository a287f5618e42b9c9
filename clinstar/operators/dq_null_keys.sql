SELECT CAST(count(*) FILTER (WHERE patient_key IS NULL) AS BIGINT) AS null_patient_keys,
       CAST(count(*) FILTER (WHERE provider_key IS NULL) AS BIGINT) AS null_provider_keys
FROM fact_encounter
