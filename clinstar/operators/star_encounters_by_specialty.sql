SELECT s.specialty_name, CAST(count(*) AS BIGINT) AS total_encounters
FROM fact_encounter f
JOIN dim_provider p ON p.provider_key = f.provider_key
JOIN dim_specialty s ON s.specialty_key = p.specialty_key
GROUP BY s.specialty_name
ORDER BY total_encounters DESC
