SELECT CAST(row_number() OVER (ORDER BY specialty_id, specialty_name) AS BIGINT) AS specialty_key,
       specialty_id, specialty_name
FROM (SELECT DISTINCT specialty_id, specialty_name FROM specialties)
