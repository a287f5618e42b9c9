SELECT s.specialty_name,
       CAST(date_trunc('month', e.encounter_date) AS TIMESTAMP) AS month,
       CAST(sum(b.allowed_amount) AS DECIMAL(22,2)) AS total_revenue
FROM billing b
JOIN (SELECT DISTINCT * FROM encounters) e ON e.encounter_id = b.encounter_id
JOIN providers p ON p.provider_id = e.provider_id
JOIN specialties s ON s.specialty_id = p.specialty_id
GROUP BY s.specialty_name, month
ORDER BY total_revenue DESC NULLS FIRST
