SELECT s.specialty_name, d.year, d.month,
       CAST(sum(f.total_allowed_amount) AS DECIMAL(22,2)) AS total_revenue
FROM fact_encounter f
JOIN dim_date d ON d.date_key = f.date_key
JOIN dim_provider p ON p.provider_key = f.provider_key
JOIN dim_specialty s ON s.specialty_key = p.specialty_key
GROUP BY s.specialty_name, d.year, d.month
ORDER BY total_revenue DESC
