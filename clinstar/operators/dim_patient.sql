SELECT CAST(row_number() OVER (ORDER BY patient_id) AS BIGINT) AS patient_key,
       patient_id, first_name, last_name, gender,
       CASE WHEN age < 18 THEN 'Child' WHEN age < 65 THEN 'Adult' ELSE 'Senior' END AS age_group
FROM (
  SELECT *,
         2025 - year(date_of_birth)
           - CASE WHEN month(date_of_birth) > 1 OR (month(date_of_birth) = 1 AND day(date_of_birth) > 1)
                  THEN 1 ELSE 0 END AS age
  FROM patients
)
