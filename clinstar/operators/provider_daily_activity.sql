SELECT f.provider_key, p.provider_id, f.date_key,
       CAST(count(*) AS BIGINT) AS encounters,
       CAST(count(*) FILTER (WHERE t.encounter_type_name = 'Inpatient') AS BIGINT) AS inpatient_encounters,
       CAST(sum(f.total_allowed_amount) AS DECIMAL(22,2)) AS total_allowed_amount
FROM fact_encounter f
LEFT JOIN dim_encounter_type t ON t.encounter_type_key = f.encounter_type_key
LEFT JOIN dim_provider p ON p.provider_key = f.provider_key
GROUP BY f.provider_key, p.provider_id, f.date_key
