SELECT CAST(row_number() OVER (ORDER BY p.provider_id) AS BIGINT) AS provider_key,
       p.provider_id,
       p.first_name || ' ' || p.last_name AS full_name,
       s.specialty_key, d.department_key,
       DATE '2010-01-01' AS effective_date,
       CAST(NULL AS DATE) AS end_date,
       TRUE AS is_current
FROM providers p
JOIN dim_specialty s ON s.specialty_id = p.specialty_id
JOIN dim_department d ON d.department_id = p.department_id
