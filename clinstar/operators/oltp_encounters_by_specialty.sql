SELECT s.specialty_name, CAST(count(*) AS BIGINT) AS total_encounters
FROM (SELECT DISTINCT * FROM encounters) e
JOIN providers p ON p.provider_id = e.provider_id
JOIN specialties s ON s.specialty_id = p.specialty_id
GROUP BY s.specialty_name
ORDER BY total_encounters DESC
