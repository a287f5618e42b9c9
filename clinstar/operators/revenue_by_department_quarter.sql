SELECT dp.department_name, d.year, d.quarter_name,
       CAST(count(*) AS BIGINT) AS encounters,
       CAST(sum(f.total_allowed_amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(f.total_allowed_amount) AS DOUBLE) / count(*) AS avg_revenue
FROM fact_encounter f
JOIN dim_date d ON d.date_key = f.date_key
JOIN dim_provider p ON p.provider_key = f.provider_key
JOIN dim_department dp ON dp.department_key = p.department_key
GROUP BY dp.department_name, d.year, d.quarter_name
