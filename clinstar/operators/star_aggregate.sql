SELECT pa.age_group, dp.department_name, d.year,
       CAST(count(*) AS BIGINT) AS encounters,
       CAST(sum(f.total_allowed_amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(f.diagnosis_count) AS BIGINT) AS diagnosis_links,
       CAST(sum(f.procedure_count) AS BIGINT) AS procedure_links
FROM fact_encounter f
JOIN dim_date d ON d.date_key = f.date_key
JOIN dim_patient pa ON pa.patient_key = f.patient_key
JOIN dim_provider p ON p.provider_key = f.provider_key
JOIN dim_department dp ON dp.department_key = p.department_key
GROUP BY pa.age_group, dp.department_name, d.year
